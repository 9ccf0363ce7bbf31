import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Builds a small documents table from (id, text) rows, with columns that operators must ignore."""
    def build(*rows):
        return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, hash string, words string")
    return build


@pytest.fixture(scope="session")
def prose():
    """Text of ``n`` made-up words that differ for every ``seed``."""
    def make(n, seed=0):
        return " ".join(f"w{seed}x{i * 7919 % 10007}" for i in range(n))
    return make
