import pytest

from tests.conftest import spark


WORDS = "river stone morning window garden letter quiet market bridge paper lantern harbour winter orchard signal".split()


def sentence(seed: int, length: int) -> str:
    return " ".join(WORDS[(seed * 7 + i * i * (seed % 5 + 1) + i // 3) % len(WORDS)] + str((seed + i) % 4 or "") for i in range(length))


@pytest.fixture(scope="session")
def odd_rows():
    """Documents made up for the tests: NULLs in every column, empty, blank and
    very long texts, copies, near copies, repeated rows and a repeated id."""
    rows = [(i, sentence(i, 5 + i * 3), "en", f"src{i % 3}") for i in range(40)]
    rows += [(100 + i, sentence(7, 60), "en", "src0") for i in range(30)]
    rows += [(200 + i, sentence(9, 80) + f" ending{i}", "de", "src1") for i in range(10)]
    rows += [(300, None, None, None), (301, "", "en", "src1"), (302, " \t\n ", "en", None), (303, "one", "fr", "src2"),
             (304, "Two  words\n", "fr", "src2"), (305, "ÄÖ ñandú ÄÖ x 中文   y", "es", "src1"),
             (306, sentence(3, 30_000), "en", "src2"), (307, "same line here\n" * 30, "en", "src1"),
             (308, "# * $ % & | < >", "en", "src1"), (None, "no id", "en", "src0"), (None, None, None, None),
             (310, "repeated row", "en", "src0"), (310, "repeated row", "en", "src0"), (311, "first text", "en", "src0"),
             (311, "second text", "en", "src0")]
    return rows


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    schema = "doc_id bigint, text string, lang string, source string, kept string, size string, fingerprint int"
    return spark.createDataFrame([(*row, "x", "y", 1) for row in odd_rows], schema).repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
