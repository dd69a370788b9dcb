import re

from paysift.llm.licenses import NOTICES, PHRASES, document_licenses, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def expected(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    places = [
        (i, label)
        for label, phrase in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts, labels = [i for i, _ in places], sorted({label for _, label in places})
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels)


def test_tables_match_brute_force(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
        rows = document_licenses(spark, folder).collect()
        assert len(rows) == len(texts) and any(row["n_base"] for row in rows)
        for row in rows:
            assert tuple(row)[1:6] == expected(texts[row["doc_id"]])
            assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(","))
            assert 0 <= row["score"] <= 1


def test_notices_and_odd_rows(spark):
    changed = NOTICES["mit-text"].replace("free of charge", "wholly free of any charge").replace("obtaining", "getting")
    rows = [
        (1, None), (2, ""), (3, "MIT"), (4, "mit, License; MIT LICENSE"), (4, "mit, License; MIT LICENSE"),
        (5, "é " * 20_000 + changed), (6, "cc by cc by"), (7, "of the software to the software"), (8, "İ apache\nlicense K"),
    ]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, label string")
    found = sorted((r["id"], r["n_words"], sorted((p["label"], p["first_word"]) for p in r["found"])) for r in find_licenses(documents).collect())
    assert found == [
        (1, 0, []), (2, 0, []), (3, 1, []), (4, 4, [("mit", 0), ("mit", 2)]), (4, 4, [("mit", 0), ("mit", 2)]),
        (5, 20_000 + len(changed.split()), [("mit-text", 20_000)]), (6, 4, [("cc-by", 0), ("cc-by", 2)]), (7, 6, []),
        (8, 4, [("apache", 1)]),
    ]
    assert find_licenses(documents.limit(0)).count() == 0


def test_licenses_that_differ_in_one_word(spark):
    texts = {1: "Licensed under CC BY-NC 4.0.", 2: "Licensed under CC BY-SA 4.0.", 3: "Licensed under CC BY 4.0."}
    texts[4] = "under the GNU General Public License"
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["id"]: {p["label"] for p in r["found"]} for r in find_licenses(documents).collect()}
    assert found == {1: {"cc-by", "cc-by-nc"}, 2: {"cc-by", "cc-by-sa"}, 3: {"cc-by"}, 4: {"gpl"}}


def test_whole_notices_close_together_stay_apart(spark):
    texts = {1: "CC BY-NC, CC BY-NC-ND", 2: "CC BY-SA / CC BY-SA", 3: "CC BY-SA or CC BY-NC or CC BY-SA"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["id"]: sorted((p["label"], p["first_word"]) for p in r["found"] if not p["exact"]) for r in find_licenses(documents).collect()}
    assert found == {
        1: [("cc-by-nc", 0), ("cc-by-nc", 3)],
        2: [("cc-by-sa", 0), ("cc-by-sa", 3)],
        3: [("cc-by-nc", 4), ("cc-by-sa", 0), ("cc-by-sa", 8)],
    }


def test_repeated_parts_of_a_notice_are_no_notice(spark):
    mpl = NOTICES["mpl"].split()
    texts = {1: "the license you may " * 4, 2: " ".join(mpl[:3] * 8), 3: " ".join(mpl[:9] + ["also"] + mpl[9:]), 4: " ".join(mpl[6:] + mpl[:6])}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["id"]: [p["label"] for p in r["found"]] for r in find_licenses(documents).collect()}
    assert found == {1: [], 2: [], 3: ["mpl"], 4: []}
    assert max(len(text.split()) for text in NOTICES.values()) <= 64
