import os

import pytest

from vidpulse.session import build_session

LONG = " ".join(f"word{i * 7919 % 6007}" for i in range(6000))
#: Made-up texts: null, empty, blank, copies, near copies, odd spaces and a very long one.
TEXTS = [None, "", " ", " \n\t ", "one", "A few words only.", "a  b   c ", "Same text here, twice.", "Same text here, twice.",
         "tab\tand\r\nline\nline\nline", "é ① ﬁ 👍🏽 ñ", "x<|endoftext|>y ▁ z", "don't; stop.. now, (really) 12 345", LONG, LONG,
         LONG.replace("word9 ", "changed "), "the the the the the the the the the the the the", "\x00 nul \x1c sep"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(app="vidpulse-llm-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def docs(spark):
    """Odd documents with an extra column that clashes with result names."""
    rows = [(10 * i, t, "mine") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, size string").repartition(3)


@pytest.fixture(scope="session")
def empty(docs):
    return docs.limit(0)


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
