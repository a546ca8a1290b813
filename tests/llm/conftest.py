"""Small made-up documents for the corpus operators."""

import pytest
from llm_text import prose


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Copies, near copies, shared passages, null, empty, blank and very long texts."""
    base, passage = prose(1, 120), prose(2, 60)
    near = base[:50] + ["changed"] + base[51:]
    texts = [" ".join(base), " ".join(base), " ".join(near), None, "", " \t\n ", "one two", "One  two",
             " ".join(prose(3, 40) + passage), "\n".join(passage + prose(4, 40)), " ".join(prose(5, 60_000)), "Änderung x y z w"]
    return spark.createDataFrame([(i, x, None if i % 5 == 4 else f"s{i % 3}", "en", "other") for i, x in enumerate(texts)],
                                 "doc_id long, text string, source string, lang string, block string").cache()
