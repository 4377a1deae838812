"""Every corpus operator with executors that have PySpark but not this package."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
import corpus_pipeline
from ridelog.llm import (decontamination, divergence, fixity, language, language_model, licences, main_text, near_duplicates, packing,
                         prefix_tree, quality, sharding, toxicity)
from ridelog.session import build_session

spark = build_session("no-package", master="local[4]", shuffle_partitions=4)

def imported(batches):
    import importlib.util
    import pandas as pd
    for _ in batches:
        yield pd.DataFrame({"found": [importlib.util.find_spec("ridelog") is not None]})

assert not spark.range(1).mapInPandas(imported, "found boolean").first().found
jobs = [corpus_pipeline.run, packing.packed_sequences, near_duplicates.document_groups, main_text.page_texts, language.document_languages,
        quality.judged_documents, toxicity.scored_documents, decontamination.contaminated_documents, licences.document_licences,
        sharding.document_shards, divergence.document_sources, language_model.document_probabilities,
        lambda spark, tables: prefix_tree.prefix_tree(prefix_tree.ordered_turns(spark.read.parquet(f"{tables}/conversations.parquet")))]
for job in jobs:
    job(spark, sys.argv[2]).write.format("noop").mode("overwrite").save()
print("all ran")
"""


def test_operators_run_without_the_package_on_executors(tmp_path):
    repo, tables = Path(__file__).resolve().parents[2], Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, str(repo), str(tables)], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert "all ran" in done.stdout, done.stderr[-3000:]
