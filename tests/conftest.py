import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="revscore-test-")
    s = (SparkSession.builder.master("local[4]")
         .config("spark.sql.shuffle.partitions", "4")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.driver.memory", "4g")
         .config("spark.checkpoint.dir", work + "/checkpoints")
         .config("spark.sql.warehouse.dir", work + "/warehouse")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def small_words(spark):
    """Word lists chosen to exercise the rules; not a usable lexicon."""
    from revscore.sources.wordlists import WordLists
    from word_lines import lines_df
    return WordLists.from_lines(
        lines_df(spark, ["good\t2.0", "great\t3.0", "nice\t1.0", "love\t3.2", "ok\t1.2",
                         "bad\t-2.5", "awful\t-3.1", "no\t-1.2", "idiot\t-2.2", "stupid\t-2.6"]),
        lines_df(spark, [":)\t1.5", ":(\t-1.5", "ok\t1.0"]),
        lines_df(spark, ["very\t+", "really\t+", "so\t+", "slightly\t-", "kind of\t-"]),
        lines_df(spark, ["luv;love", "vg;very good", "gr8t;great!"]),
        lines_df(spark, ["not", "never", "without", "nor"]))
