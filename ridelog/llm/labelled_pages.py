"""Made-up pages in common layouts, labelled for training the main-text model.

``data-text="yes"`` marks an element whose text belongs to the article, ``"no"`` one whose text does
not; what lies inside follows the nearest mark. Unmarked pages start as ``no``.
"""

PAGES = [
    # News page with the sectioning elements of HTML 5.
    """<body><header class="site-header"><a href="/">The Daily Example</a><nav><ul><li><a href="/a">World</a></li><li><a href="/b">Sport</a></li></ul></nav></header>
    <div class="cookie-banner notice">We use cookies. <button>Accept</button></div>
    <main><article data-text="yes"><h1>River bridge opens after two years</h1><p>The new bridge over the river opened on Monday, and the first cars crossed it at noon.</p>
    <p>Work had begun <a href="/w">two years ago</a>, after a flood took the old one.</p><aside class="related" data-text="no"><h3>Related</h3><ul><li><a href="/r">Flood of the century</a></li></ul></aside>
    <h2>What comes next</h2><p>The town will now repair the roads on both banks.</p></article></main>
    <section id="comments" class="comments"><h3>3 comments</h3><div class="comment"><p>Great news, I have waited for this bridge for a long time.</p></div><form><textarea></textarea></form></section>
    <aside class="sidebar"><h3>Most read</h3><p>Ten walks for a rainy day in the hills.</p></aside><footer><p>&copy; The Daily Example. All rights reserved.</p></footer></body>""",
    # Article after a menu and an advert, as plain markup.
    """<body><nav><ul><li><a href="/x">Home</a></li><li><a href="/y">About</a></li><li><a href="/z">Contact</a></li></ul></nav><div class="ad">Buy our fine shoes today, half price.</div>
    <article data-text="yes"><h1>How to prune a pear tree</h1><p>Prune in late winter, when the buds are still closed.<p>Cut just above a bud that points away from the trunk.</p><ul><li>Remove dead wood first.</li><li>Keep the centre open.</li></ul></article>
    <footer>&copy; garden.example &middot; Written by people who like pears.</footer></body>""",
    # Older layout of plain divisions.
    """<body><div id="header"><div class="logo">Example Blog</div></div><div id="menu" class="menu"><ul><li><a href="/1">Archive</a></li><li><a href="/2">Links</a></li></ul></div>
    <div id="wrapper"><div id="content" class="post"><div data-text="yes" class="entry-content"><h2>A week on the coast</h2><p>We took the slow train along the sea and got off wherever the beach looked empty.</p><p>On the third day it rained.</p><blockquote>Rain is only the sea going home.</blockquote></div>
    <div class="share social"><a href="/s">Share</a> <a href="/t">Tweet</a></div></div><div id="sidebar"><h4>Tags</h4><p>Travel, trains and a few recipes that we liked.</p></div></div>
    <div id="respond" class="comment-list"><div class="comment-body">Lovely pictures, thank you for sharing them with us all.</div></div><div id="footer" class="copyright">Copyright Example Blog</div></body>""",
    # Page whose whole body is wrapped in a form.
    """<body><form id="page"><div class="navbar"><a href="/h">Start</a> <a href="/n">News</a></div><div class="main" data-text="yes"><h1>Opening hours of the library</h1><p>The library is open from nine to six on working days, and until noon on Saturdays.</p><table><tr><th>Day</th><th>Hours</th></tr><tr><td>Monday</td><td>9 to 18</td></tr></table></div>
    <div class="newsletter signup"><p>Subscribe to our newsletter and never miss an event.</p><input><button>Subscribe</button></div><div class="footer"><a href="/i">Imprint</a> <a href="/p">Privacy</a></div></form></body>""",
    # Text directly in the body.
    """<body data-text="yes"><h1>Notes on old clocks</h1><p>A clock that stops at night is often only dirty.</p><p>Clean the pivots with a splinter of soft wood.</p><p data-text="no"><a href="/back">Back</a> <a href="/next">Next</a></p></body>""",
    # Article with boxes in between.
    """<body><div class="topbar banner">Free delivery on all orders this week only.</div><div class="breadcrumb breadcrumbs"><a href="/">Home</a> <a href="/food">Food</a></div>
    <div class="article" data-text="yes"><header><h1>Bread without kneading</h1></header><div class="body text"><p>Mix flour, water, salt and very little yeast, and leave the dough alone for a day.</p><div class="advert sponsored promo" data-text="no"><p>The best ovens of the year, tested by our partner for you.</p></div>
    <p>Then bake it in a hot pot with the lid on.</p><figure><figcaption>The loaf after forty minutes.</figcaption></figure></div></div>
    <div class="comments-area"><article class="comment"><p>I tried it twice and it came out well both times, even with rye.</p></article><article class="comment reply"><p>Mine stuck to the pot, what did I do wrong there?</p></article></div>
    <div class="popup modal newsletter"><p>Join forty thousand readers and get a recipe each week.</p></div><footer class="site-footer"><ul><li><a href="/j">Jobs</a></li><li><a href="/k">Press</a></li></ul></footer></body>""",
    # Main element with a side column, notices and a search form.
    """<body><div role="banner" class="header"><form class="search"><label>Search this site</label><input></form></div><div role="navigation" class="nav"><a href="/1">Guides</a><a href="/2">Forum</a></div>
    <div class="alert notice consent cookie" id="gdpr">This site stores data on your device, see our policy for details.</div>
    <main data-text="yes"><section><h1>Reading a weather map</h1><p>Lines that lie close together mean strong wind.</p></section><section class="content"><h2>Fronts</h2><p>A warm front is drawn with half circles, a cold one with triangles.</p><pre>H = high, L = low</pre></section></main>
    <div class="widget sidebar ads" role="complementary"><p>Learn to sail in ten days with the school by the lake.</p></div><div class="pagination pager"><a href="/p2">2</a> <a href="/p3">3</a></div><div role="contentinfo" class="legal">Terms of use apply to all pages of this site.</div></body>""",
    # Short text, long surroundings.
    """<body><header><p>A site about small boats and the people who build them, since many years.</p></header><nav class="menu"><p>All our pages are sorted by length of the boat, choose one below.</p><a href="/a">Short</a></nav>
    <article data-text="yes"><h1>Sold</h1><p>The dinghy is sold.</p></article><aside><p>Other boats that might interest you are listed on the following page, with prices.</p></aside>
    <section class="comments discussion"><h2>Comments</h2><ol><li>What a pity, I wanted to buy that boat for my daughter.</li><li>Congratulations to the new owner, and fair winds.</li></ol></section><footer><p>Our office is closed on Sundays and public holidays, please write to us instead.</p></footer></body>""",
    # Article text straight in divisions.
    """<body><div class="nav"><div><a href="/q">Questions</a></div></div><div class="story" data-text="yes"><div class="title">The last lamplighter</div><div>Every evening at dusk he walked the same eleven streets.</div><div>Nobody had told him that the lamps were electric now.</div>
    <div class="related-posts recommended" data-text="no"><div><a href="/m">More stories from the old town</a></div></div><form data-text="no"><p>Rate this story with one to five stars, please.</p><button>Send</button></form></div><div class="bottom footer"><div>Printed on recycled pixels.</div></div></body>""",
]

#: Class names and ids that pages commonly give to what surrounds an article, and to the article.
AROUND = """ad ads advert advertisement sponsored sponsor promo banner cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup
login search form menu nav navbar navigation topbar header masthead breadcrumb breadcrumbs sidebar aside rail widget related recommended more popular trending
share social follow comment comments discussion replies reply respond disqus pagination pager tags footer bottom copyright legal disclaimer privacy imprint""".split()
WITHIN = "article post entry content story main text body page single".split()
#: Elements that surround an article by their own meaning.
AROUND_TAGS = "nav header footer aside form".split()

_SENTENCES = ["The ferry leaves at seven and returns before dark.", "Nobody in the village remembered who had planted the trees.", "Sign in",
              "It took three winters to dry the wood.", "See all 24", "We write to you once a week, and you can leave at any time.",
              "A second sample gave the same result, which surprised the whole team and led to another year of work.", "Thank you, this was a pleasure to read."]


def layout_pages() -> list[str]:
    """Two made-up pages for each usual name: what carries it stands around the article in one, and inside it in the other."""
    pages = []
    for n, name in enumerate(name for name in [*AROUND, *AROUND_TAGS] for _ in range(2)):
        text = [_SENTENCES[(n + k) % len(_SENTENCES)] for k in range(len(_SENTENCES))]
        inside, turn = n % 2 == 1, n // 2
        tag = name if name in AROUND_TAGS else ("div", "section", "ul", "div", "ol")[turn % 5]
        inner = (f"<li>{text[0]}</li><li>{text[1]}</li>" if tag in ("ul", "ol") else
                 (text[0], f'<a href="/1">{text[2]}</a> <a href="/2">{text[4]}</a>', f"<h3>{text[2]}</h3><p>{text[0]}</p><p>{text[1]}</p>",
                  f"<h2>{text[7]}</h2><p>{text[6]}</p>")[turn % 4])
        named = f'{"id" if turn % 3 == 0 else "class"}="{name}"'
        within = WITHIN[turn % len(WITHIN)]
        title = (f"<h1>{text[3]}</h1>", f"<header><h1>{text[3]}</h1></header>", f'<header class="{within}-header"><h1>{text[3]}</h1><p>{text[2]}</p></header>')[turn % 3]
        items = ("", f"<ul><li>{text[4]}</li><li>{text[5]}</li></ul>", f"<table><tr><td>{text[4]}</td></tr></table>",
                 f'<p><a href="/3">{text[5]}</a></p><ul><li><a href="/4">{text[4]}</a></li><li><a href="/5">{text[2]}</a></li></ul>')[turn % 4]
        length = 1 + turn % 3
        # A name that marks what surrounds an article may not mark a header that belongs to it.
        box = "" if inside and tag == "header" else f'<{tag} data-text="no" {named}>{inner}</{tag}>'
        more = f"<h2>{text[7]}</h2><p>{text[6]}</p><div>{text[1]}</div>" * (length - 1)
        article = f"{title}<p>{text[4]}</p>{box if inside and turn % 2 else ''}<p>{text[0]}</p>{more}{items}{box if inside and not turn % 2 else ''}"
        if turn % 9 == 0 and not inside:  # columns of a table
            pages.append(f'<body><table><tr><td data-text="no" {named}>{inner}</td><td data-text="yes">{article}</td></tr></table></body>')
            continue
        opened, closed = (("<article", "</article>"), (f'<div class="{within}"', "</div>"), ("<main", "</main>"), (f'<section id="{within}"', "</section>"),
                          (f'<article class="{within}"', "</article>"))[turn % 5]
        before, after = (box, "") if turn % 2 else ("", box)
        if inside:
            before, after = f"<header><a href='/'>{text[2]}</a></header><nav><ul><li><a href='/6'>{text[5]}</a></li></ul></nav>", f"<footer><p>{text[1]}</p></footer>"
        bare = turn % 7 == 0 and not inside  # the article stands in the body itself
        pages.append(f'<body data-text="yes">{before}{article}{after}</body>' if bare else
                     f'<body>{before}{opened} data-text="yes">{article}{closed}{after}</body>')
    return pages
