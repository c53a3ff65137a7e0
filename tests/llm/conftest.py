import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents with null and empty texts, repeated rows, shared lines and passages, and clashing column names."""
    passage = " ".join(f"shared{i}" for i in range(40))
    body = lambda n: " ".join(f"word{n}x{i * i % 97}" for i in range(90))
    rows = [(i, f"{body(i)}\n{'A common line of text' if i % 3 else 'other ' + str(i)}\n{passage if i % 4 == 0 else ''}",
             ["en", None, "de"][i % 3], ["a", "b", None][i % 3], i) for i in range(1, 40)]
    rows += [(40, None, "en", "a", 0), (41, "", None, None, None), (42, body(1), "en", "b", 1), (43, body(1), "en", "b", 1),
             (43, body(1), "en", "b", 1), (44, "# % <> ** && $$ || " * 60, "en", "a", 2), (None, body(2), "en", "a", 3),
             (45, "x" * 5000 + " É▁\n\n </s>", "fr", "c", 4), (46, "same words here " * 80, "fr", "c", 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long").coalesce(3)
