import re

from tidelog.llm.licenses import BASE_NOTICES, NOTICES, NoticeFinder, find_notices, license_summary

TEXTS = [
    "Released under the MIT License. mit -- license, MIT\nLicense",
    "permitlicense and mit licenses are none",
    "This work is licensed under the GNU General Public License, version 3.",
    "licensed under the Apache Lisence, version 2.0",
    "Permision is hereby granted, free of charge, to any persn obtaining a copy",
    "LICENSED under CC BY-NC 4.0",
    "mit licenseé",
    "Général Public license",
    "",
    None,
    "a" * 50_000 + " mit license",
]


def plain_base(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = []
    for notice in BASE_NOTICES:
        phrase = notice.phrase.split()
        places += [(i, notice.label) for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
    starts = [i for i, _ in places]
    labels = ",".join(sorted({label for _, label in places}))
    return len(words), len(places), min(starts, default=None), max(starts, default=None), labels


def test_unchanged_phrases_are_all_found(spark, docs):
    made = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for table in (made, docs.select("doc_id", "text")):
        found = find_notices(table)
        rows = zip(table.orderBy("doc_id").collect(), license_summary(found).orderBy("doc_id").collect(), strict=True)
        for row, summary in rows:
            assert tuple(summary[1:6]) == plain_base(row["text"])
            assert 0 <= summary["score"] <= 1


def test_misspelt_notices(spark):
    made = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    labels = {row["doc_id"]: row["labels"] for row in license_summary(find_notices(made)).collect()}
    assert [labels[i] for i in (0, 1, 2, 3, 4, 5, 8, 9)] == ["mit", "", "gpl", "apache", "mit", "cc", "", ""]
    notices = {row["doc_id"]: row["notices"] for row in find_notices(made).collect()}
    (apache,) = notices[3]
    assert (apache["edits"], apache["first_word"], apache["n_words"]) == (2, 0, 8)


def test_misspelt_notices_before_a_better_one(spark):
    text = "gnu generol public license gnu general public license gnu generol public license"
    row = find_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    found = [(n["first_word"], n["edits"]) for n in row["notices"] if n["phrase"] == "gnu general public license"]
    assert found == [(0, 1), (4, 0), (8, 1)]


def test_long_text_full_of_misspelt_notices():
    """Made-up text of 1 MB; searching all of it again for every notice would take hours."""
    text = b"gnu generol public license gnu general public license mozila public license " * 13_000
    n_words, found = NoticeFinder(NOTICES).find(text)
    gnu = [(n["first_word"], n["edits"]) for n in found if n["phrase"] == "gnu general public license"]
    assert gnu == [(11 * i + at, edits) for i in range(13_000) for at, edits in ((0, 1), (4, 0))]
    assert n_words == 143_000 and sum(n["label"] == "mpl" for n in found) == 13_000


def test_texts_without_rows(spark):
    assert license_summary(find_notices(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
