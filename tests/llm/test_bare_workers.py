"""Corpus jobs on executors that have no copy of this package."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import os, sys
root, scratch = sys.argv[1:]
sys.path.append(root)
from pyspark.sql import SparkSession
spark = (
    SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
    .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", scratch).getOrCreate()
)

def importable(batches):
    import importlib.util
    import pyarrow as pa
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"found": [importlib.util.find_spec("tidemark") is not None] * len(batch)})

assert not spark.range(1).mapInArrow(importable, "found boolean").first().found
from tidemark.llm import exact_copies, phrases, token_files, vector_codes
docs = spark.createDataFrame([(i, "a few words, a few more " * 9, "en") for i in range(8)], "doc_id long, text string, lang string")
tokens = token_files.encode_corpus(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
vectors = spark.createDataFrame([(i, [float(i)] * 16, 1) for i in range(8)], "vec_id long, embedding array<float>, label int")
print("rows", tokens.count(), exact_copies.find_copies(docs).count(), phrases.mine_phrases(docs).count() > 0, vector_codes.compress_vectors(vectors).count())
"""


def test_workers_need_no_copy_of_the_package():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and not os.path.isdir(os.path.join(p, "tidemark"))]
    env = os.environ | {"PYTHONPATH": os.pathsep.join(paths)}
    done = subprocess.run([sys.executable, "-c", SCRIPT, root, folder], cwd=folder, env=env, capture_output=True, text=True, timeout=600)
    assert "rows 8 8 True 8" in done.stdout, done.stderr[-3000:]
