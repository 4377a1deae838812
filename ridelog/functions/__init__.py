"""Column-level building blocks: contract rules, time text, hashing, codecs."""
