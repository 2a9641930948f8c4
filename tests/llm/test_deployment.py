"""Test that the corpus jobs run on executors without this library installed."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

APPLICATION_SCRIPT = """
import sys

sys.path.insert(0, sys.argv[1])

import corpus_pipeline
from rangeledger.concurrency import side_by_side
from rangeledger.llm import exact_dedup, html_extraction, licenses, manifest, mixing, near_dedup, packing
from rangeledger.llm import prefix_trie, quality, sharding, substring_dedup, tokenization, vector_search
from rangeledger.session import build_session

jobs = [
    corpus_pipeline.run, exact_dedup.exact_duplicate_report, html_extraction.page_texts, licenses.license_report,
    manifest.corpus_roots, mixing.mixture_report, near_dedup.near_duplicate_report, packing.packing_report,
    prefix_trie.shared_prefix_report, quality.quality_report, sharding.shard_report,
    substring_dedup.repeated_passage_report, tokenization.token_report, vector_search.nearest_embeddings,
]
options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
settings = {"spark.sql.shuffle.partitions": "2", "spark.driver.memory": "4g", "spark.driver.extraJavaOptions": options}
spark = build_session("local[4]", settings)
spark.sparkContext.setLogLevel("ERROR")
assert all(side_by_side(spark, *(lambda job=job: job(spark.newSession(), sys.argv[2]).collect() for job in jobs)))
"""


@pytest.mark.concurrent
@pytest.mark.slow
def test_all_jobs_run_outside_repo_without_pythonpath(data_root, tmp_path):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        APPLICATION_SCRIPT,
        str(Path(__file__).parents[2]),
        str(data_root / "sf0.001"),
    ]
    result = subprocess.run(
        command, cwd=tmp_path, env=environment, capture_output=True, text=True
    )
    assert result.returncode == 0, result.stderr[:4000]
