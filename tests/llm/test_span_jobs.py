"""Licence notices and personal data, as the jobs report them, against plain searches of made-up texts."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from lumenstat.llm import jobs

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _table(spark, folder, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return {i: t or "" for i, t in rows}


@pytest.fixture(scope="module")
def pieces():
    # Made up: no such people, addresses or cards exist. The card numbers are published test numbers.
    return {
        "licence": ["Under the MIT License", "under  the\nmit license", "Apache License, Version 2.0", "CC-BY-NC 4.0", "cc by", "mit",
                    "the apache", "license version 2", "é", "under the", "MIT License.", "12", "-"],
        "personal": ["a.b+c@mail.example.org", "x@y", "@b.c", "1.2.3.4", "300.1.1.1", "001.02.3.255", "1.2.3.4.5", "4111 1111 1111 1111",
                     "4111-1111-1111-1112", "5500005555555559", "+49 (30) 1234-5678", "+1 23", "+123456789012345678", "12 34", "é", "card:", "😀", "."],
    }


def _some(pieces, count=400):
    pick = random.Random(9)
    return [None, ""] + [pick.choice([" ", ", ", "\n", ""]).join(pick.choices(pieces, k=pick.randrange(1, 12))) for _ in range(count)]


def test_licence_places_and_labels(spark, tmp_path, pieces):
    texts = _table(spark, tmp_path, _some(pieces["licence"]))
    for row in jobs.document_licenses(spark, str(tmp_path)).collect():
        words = re.findall(WORD, texts[row["doc_id"]].translate(LOWER))
        found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                 if words[i:i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in found]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (
            len(words), len(found), min(places, default=None), max(places, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in found}))
        assert set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def _luhn(digits):
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _confirmed(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")),
            "card": 13 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def test_personal_data_places_and_digest(spark, tmp_path, pieces):
    texts = _table(spark, tmp_path, _some(pieces["personal"]))
    total = 0
    for row in jobs.document_personal_data(spark, str(tmp_path)).collect():
        text = texts[row["doc_id"]]
        spans = {kind: [m.span() for m in re.finditer(pattern, text) if _confirmed(kind, m.group())] for kind, pattern in KINDS.items()}
        assert {kind: row[f"n_{kind}"] for kind in KINDS} == {kind: len(found) for kind, found in spans.items()}, text
        listed = ",".join(f"{kind}:{start}:{end}" for kind, found in spans.items() for start, end in found)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest(), text
        assert set(listed.split(",")) - {""} <= set(row["spans"].split(","))
        total += len(listed) > 0
    assert total > 100


def test_jobs_give_nothing_for_an_empty_table(spark, tmp_path):
    spark.range(0).select(F.col("id").alias("doc_id"), F.lit("").alias("text")).write.parquet(f"{tmp_path}/documents.parquet")
    for job in (jobs.document_licenses, jobs.document_personal_data, jobs.document_quality):
        assert job(spark, str(tmp_path)).count() == 0
