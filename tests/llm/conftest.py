import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, row_no string, kind int"


@pytest.fixture(scope="session")
def rows():
    """Made-up documents: prose, copies, near copies, shared passages, nulls, repeated rows and ids, empty and long texts."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, out = prose(60), []
    for i in range(40):
        text = prose(rng.randint(1, 150))
        if i % 5 == 0:
            text += "\n" + passage + " " + prose(5)
        out.append((i, text, rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None]), "x", 1))
    base = prose(200).split(" ")
    for i in range(40, 46):
        near = list(base)
        near[i] = "changed"
        out.append((i, " ".join(near).upper() if i == 45 else " ".join(near), "en", "a", "x", 1))
    out += [out[3], out[3], (3, "another text", "en", "a", "x", 1), (None, out[4][1], "en", "b", "x", 1), (50, None, None, None, None, None), (51, "", "en", "a", "x", 1)]
    out += [(52, " \n\t ", "en", "a", "x", 1), (53, prose(9000), "en", "a", "x", 1), (54, "ab " * 400, "en", "b", "x", 1), (55, "日本 😀 text", "ja", "b", "x", 1)]
    return out


@pytest.fixture(scope="session")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents") / "table")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("doc_id < -1")
