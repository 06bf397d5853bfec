import os

import pytest


@pytest.fixture(scope="session")
def tokenizer() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents with extra columns whose names clash with those the operators make."""

    def build(rows):
        wide = [(i, t, "x", 1, 0.5) for i, t in rows]
        return spark.createDataFrame(wide, "doc_id long, text string, start string, n long, score double")

    return build
