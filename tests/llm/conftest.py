import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from rangeledger.llm.byte_bpe import ByteBpe
from rangeledger.llm.corpus import read_table
from rangeledger.llm.html_extraction import fit_weights
from rangeledger.llm.tokenization import DEFAULT_VOCABULARY


@pytest.fixture(scope="session")
def session(spark):
    """Return a session with partition coalescing and automatic broadcast joins disabled."""
    test_session = spark.newSession()
    test_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    test_session.conf.set("spark.sql.shuffle.partitions", "3")
    test_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return test_session


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return pq.read_table(Path(sample_dir) / "documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def vocabulary_file():
    return Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY


@pytest.fixture(scope="session")
def library(vocabulary_file):
    return Tokenizer.from_file(str(vocabulary_file))


@pytest.fixture(scope="session")
def bpe(vocabulary_file):
    return ByteBpe.from_json(vocabulary_file.read_text(encoding="utf-8"))


@pytest.fixture(scope="session")
def prior_weights(session, sample_dir):
    return fit_weights(read_table(session, sample_dir, "pages").limit(0))


@pytest.fixture(scope="session")
def learnt_weights(session, sample_dir):
    return fit_weights(read_table(session, sample_dir, "pages"))
