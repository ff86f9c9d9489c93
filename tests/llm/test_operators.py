"""Each corpus operator on small tables that the tests build, against plain
Python versions.  All texts, names, numbers and addresses are made up."""

from __future__ import annotations

import json
import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm import (
    boosting, bpe, components, decontamination, exact_dedup, line_dedup, near_dedup, personal_data, quality, repeats, token_files, url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, kept boolean"


def table(spark, texts):
    """Documents with ids from 1, nulls elsewhere, and columns whose names the
    operators use themselves."""
    return spark.createDataFrame([(i, text, None, None, None, 7, None) for i, text in enumerate(texts, 1)], SCHEMA)


def prose(seed: int, words: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdeéñ", k=chance.randint(2, 7))) for _ in range(words))


BASE = prose(1, 200)
TEXTS = [BASE, None, "", BASE, " \n", "one", prose(2, 90) + " " + BASE[:600], BASE.replace(" ", "  ", 3), prose(3, 30_000), BASE + " more"]


def test_exact_copies_ignore_white_space(spark):
    rows = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.exact_duplicates(table(spark, TEXTS)).collect()}
    assert rows == {1: (1, 3), 2: (2, 2), 3: (2, 2), 4: (1, 3), 5: (5, 1), 6: (6, 1), 7: (7, 1), 8: (1, 3), 9: (9, 1), 10: (10, 1)}


def test_near_copies(spark):
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.near_duplicates(table(spark, TEXTS)).collect()}
    assert {i: c for i, (_, c) in rows.items()} == {1: 1, 2: 2, 3: 3, 4: 1, 5: 5, 6: 6, 7: 7, 8: 1, 9: 9, 10: 1}
    assert rows[1][0] == 196 and rows[2][0] == 0 and rows[6][0] == 1


def test_near_copies_among_texts_on_one_pattern(spark):
    """Most texts resemble all others without reaching the threshold."""
    chance = random.Random(4)
    pattern = prose(5, 120).split()
    texts = []
    for number in range(240):
        words = (texts[chance.randrange(number)].split() if number % 5 == 4 else pattern).copy()
        for _ in range(chance.randint(0, 3) if number % 5 == 4 else 7):
            words[chance.randrange(len(words))] = f"w{chance.randrange(400)}"
        texts.append(" ".join(words))
    sets = [{tuple(words[i:i + 3]) for i in range(len(words) - 2)} for words in map(str.split, texts)]
    smallest = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and smallest[a] != smallest[b]:
                low, high = sorted((smallest[a], smallest[b]))
                smallest = [low if x == high else x for x in smallest]
    found = near_dedup.near_duplicates(table(spark, texts), width=3, threshold=0.85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: c + 1 for i, c in enumerate(smallest, 1)}
    assert 100 < len(set(smallest)) < 230


def test_components_follow_long_paths(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (5, 5), (100, 101)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(41)} | {(i, 100) for i in (100, 101, 102)}


def test_repeated_passages_go_from_later_documents(spark):
    kept = {r["doc_id"]: r["text"] for r in repeats.remove_repeats(table(spark, TEXTS)).collect()}
    assert kept[1] == BASE and kept[4] == "" and kept[8] == "" and kept[10] == "more" and kept[2] is None
    words, first = TEXTS[6].split(), BASE.split()
    covered = set()
    windows = {tuple(first[i:i + 50]) for i in range(len(first) - 49)}
    for i in range(len(words) - 49):
        if tuple(words[i:i + 50]) in windows:
            covered.update(range(i, i + 50))
    assert covered and kept[7] == " ".join(w for i, w in enumerate(words) if i not in covered)


def test_benchmark_passages(spark):
    items = [(1, "Alpha beta, gamma delta! epsilon zeta eta theta iota kappa lambda"), (2, "only-two"), (3, None), (4, "--"), (1, None)]
    texts = ["x ALPHA beta gamma delta epsilon zeta eta theta iota kappa y", "only two alpha beta gamma", None, "", "only"]
    found = decontamination.contamination_report(table(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"]: (r["n_hit"], r["items"]) for r in found.collect()} == {1: (10, ["1"]), 2: (2, ["2"])}
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination_report(table(spark, texts), empty).count() == 0


def test_benchmark_passages_in_rows_that_repeat_an_id(spark):
    """Two texts of document 1 hold the passage in the same place; those of
    document 2 hold one part of it each."""
    passage = prose(1, 10)
    first, last = " ".join(passage.split()[:6]), " ".join(passage.split()[6:])
    rows = [(1, f"x {passage} y"), (1, f"x {passage} y z"), (2, f"x {first} 1 2 3 4"), (2, f"x 1 2 3 4 5 6 {last}")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    found = decontamination.find_contamination(documents, benchmark).collect()
    assert [tuple(r) for r in found] == [(1, 1, 10, 1)]


def test_personal_data(spark):
    texts = ["é mail a.b@mail.example.com, 10.0.0.1 or 300.1.1.1", "card 4111 1111 1111 1111 not 4111 1111 1111 1112",
             "call +1 (555) 010-9999 now", None, "", "a@b a@b.c@d.e " + "7" * 30_000]
    rows = personal_data.find_personal_data(table(spark, texts)).select("doc_id", personal_data.span_list("checked").alias("s")).collect()
    assert {r["doc_id"]: r["s"] for r in rows} == {
        1: "email:7:27,ip:29:37", 2: "card:5:24", 3: "phone:5:22", 4: "", 5: "", 6: "email:4:9",
    }


def test_trees_find_secrets(spark):
    """Named tokens teach the trees what an unnamed one looks like.  All of them
    are random digits, made up here."""
    chance = random.Random(9)
    secret = lambda: "a1" + "".join(chance.choices("0123456789abcdef", k=38))
    texts = [f'{prose(i, 9)} token = "{secret()}" end' for i in range(30)] + [f'"{secret()}"', f"{prose(40, 30)} chapter-12-of-the-long-story"]
    rows = personal_data.find_personal_data(table(spark, texts)).withColumn("found", personal_data.span_list("spans")).collect()
    found = {r["doc_id"]: r["found"] for r in rows}
    assert all(found[i + 1] == f"secret:{text.index('a1')}:{text.index('a1') + 40}" for i, text in enumerate(texts[:31])) and found[32] == ""


def test_boosting_learns_an_interaction():
    cells = [boosting.Cell(f, 100, 95 if f in (1, 2) else 5) for f in range(4)]
    trees = boosting.fit_trees(cells, 2)
    threshold = boosting.calibrated_threshold(cells, trees, 0.9)
    assert [boosting.score_of(trees, f) >= threshold for f in range(4)] == [False, True, True, False]
    assert boosting.calibrated_threshold([], boosting.fit_trees([], 2), 0.9) == float("inf")


def test_url_entries(spark):
    urls = ["http://A.Example.org/es/1?x", "https://example.org/en/12", "ftp://other.org/", "http://b.com/de/", "http://org", None, "no scheme", "http://notexample.org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, url_filter.SITE_ENTRIES).collect()}
    assert rows == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"), 1: ("example.org", "/en/12", "example.org/en/1", "block"),
        2: ("other.org", "/", "org/", "allow"), 3: ("b.com", "/de/", "com/de/", "block"), 4: ("org", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("notexample.org", "/es/", "org/", "allow"),
    }


def test_site_boilerplate(spark):
    texts = [f"Menu \n{prose(i, 5)}\n\nend {i}" for i in range(8)] + ["Menu", None, ""]
    kept = [r["text"] for r in line_dedup.drop_boilerplate(table(spark, texts)).orderBy("doc_id").collect()]
    assert kept == [text.split("\n", 1)[1] for text in texts[:8]] + ["Menu", None, ""]


def test_copies_of_a_page_are_no_boilerplate(spark):
    """A third of the pages are copies of one text, which has the menu too."""
    copied = f"Menu\n{prose(50, 8)}\n{prose(51, 8)}"
    own = [f"Menu\n{prose(i, 8)}" for i in range(20)]
    documents = table(spark, own + [copied] * 10)
    kept = [r["text"] for r in line_dedup.drop_boilerplate(documents).orderBy("doc_id").collect()]
    assert kept == [text.split("\n", 1)[1] for text in own + [copied] * 10]


def test_copies_of_a_page_do_not_hide_boilerplate(spark):
    """The menu is on 6 of 61 texts, but on 6 of 160 pages."""
    texts = [f"Menu\n{prose(i, 8)}" for i in range(6)] + [prose(i, 8) for i in range(6, 60)] + [prose(60, 8)] * 100
    kept = [r["text"] for r in line_dedup.drop_boilerplate(table(spark, texts)).orderBy("doc_id").collect()]
    assert kept == [text.removeprefix("Menu\n") for text in texts]


def test_boilerplate_of_small_sites(spark):
    """Sites of two to seven pages; the last one has two versions of a page."""
    sites = {
        "two": [f"Menu\n{prose(i, 8)}" for i in range(2)],
        "four": [f"{prose(i, 8)}\n Menu" for i in range(3)] + [prose(3, 8)],
        "seven": [f"Menu\n{prose(i, 8)}" for i in range(3)] + [prose(i, 8) for i in range(3, 7)],
        "versions": [f"{prose(1, 8)}\n{prose(2, 8)}\nversion {i}" for i in range(2)],
    }
    rows = [(site, i, text) for site, texts in sites.items() for i, text in enumerate(texts)]
    found = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "source string, page long, text string")).collect()
    kept = {(r["source"], r["page"]): r["text"] for r in found}
    assert kept == {
        (site, i): text.removeprefix("Menu\n").removesuffix("\n Menu") for site, i, text in rows
    }


def test_near_copies_keep_their_text(spark):
    """Ten versions of one document among 100 pages with a menu: cleaned, then
    reduced to one, it is still whole."""
    shared = [prose(70 + i, 30) for i in range(6)]
    texts = [f"Menu\n{prose(i, 60)}" for i in range(90)] + ["\n".join(["Menu", *shared, f"version {i} of {i}"]) for i in range(10)]
    cleaned = line_dedup.drop_boilerplate(table(spark, texts).withColumn("source", F.lit("site"))).cache()
    groups = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(cleaned).collect()}
    assert [groups[i] for i in range(1, 101)] == [*range(1, 91), *[91] * 10]
    rows = {r["doc_id"]: r for r in cleaned.collect()}
    assert all(line in rows[91]["text"] for line in shared) and rows[1]["text"] == texts[0].removeprefix("Menu\n")
    assert all(r["n_chars"] == len(r["text"]) for r in rows.values())


ODD_TEXTS = ["It's  ÉCOLE\t no.42!!", "a   b \n c\x1cd ", "<|endoftext|> x", "ΣΑΣ é", "　x\xa0y", "", BASE, "🙂🙂 ok"]


def test_bpe_equals_the_library(spark):
    library = Tokenizer.from_file(bpe.default_vocabulary())
    rows = bpe.encode_texts(table(spark, [*ODD_TEXTS, None]), decode=True)
    rows = rows.withColumn("again", bpe.decode_ids(bpe.default_vocabulary(), spark)("token_ids"))
    for row, text in zip(rows.orderBy("doc_id").collect(), [*ODD_TEXTS, ""]):
        ids = library.encode(text, add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == row["again"] == library.decode(ids, skip_special_tokens=False)


def test_token_encoder_equals_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY_FILE)
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = token_files.PieceEncoder(file.read())
    for text in ODD_TEXTS:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_encoders_know_every_character():
    """Letters, digits and marks of any Unicode version, between plain letters."""
    characters = [chr(i) for i in range(0x80, 0x20000) if not 0xD800 <= i < 0xE000]
    texts = [f"a{x}b{x}1" for x in characters]
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        words = bpe.WordBpe(json.load(file))
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        pieces = token_files.PieceEncoder(file.read())
    for name, coder in (("word_bpe_49k.json", words), ("byte_bpe_50k.json", pieces)):
        expected = Tokenizer.from_file(os.path.join(folder, name)).encode_batch(texts, add_special_tokens=False)
        assert [x for x, text, found in zip(characters, texts, expected) if coder.encode(text).tolist() != found.ids] == []


def test_packed_ids_round_trip(tmp_path):
    chance = np.random.default_rng(3)
    documents = [(i, chance.integers(0, 1 << 16, size, dtype=np.uint32)) for i, size in enumerate((0, 1, 300_000, 5))]
    uri = f"file://{tmp_path}/tokens.s8b"
    assert token_files.write_file(uri, documents) == (4, 300_006)
    assert all(a == b and (x == y).all() for (a, x), (b, y) in zip(documents, token_files.read_file(uri), strict=True))
    wide = np.array([0] * 250 + [1 << 59, (1 << 60) - 1, 1 << 60, (1 << 64) - 1, 3], np.uint64)
    assert (token_files.unpack(token_files.pack(wide)) == wide).all()


def test_quality_on_held_out_documents(spark):
    good = [prose(i, 120) for i in range(60)]
    poor = [" ".join([prose(i, 1)] * 120) for i in range(60)]
    statistics = quality.document_statistics(table(spark, good + poor + [None, ""]))
    labels = spark.createDataFrame([(i + 1, int(i < 60)) for i in range(0, 120, 2)] + [(2, None)], "doc_id long, quality int")
    scored = quality.score_statistics(statistics, quality.fit_quality(quality.training_rows(statistics, labels))).collect()
    assert all((r["score"] >= 0.5) == (r["id"] <= 60) for r in scored if r["id"] <= 120)
    assert all(0 <= r["score"] <= 1 for r in scored) and len(scored) == 122
    assert quality.fit_quality(statistics.limit(0).selectExpr("statistics", "1 AS quality")).scores(np.zeros((1, 10))) == [0.5]


def test_empty_tables(spark):
    none = table(spark, ["x"]).limit(0)
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert line_dedup.drop_boilerplate(none).count() == 0
    assert bpe.encode_texts(none).count() == 0


def test_symbols_depend_on_the_window_alone():
    words = np.random.default_rng(5).integers(1, 50, 3000).astype(np.uint64)
    whole = repeats.window_symbols(words, 50)
    part = repeats.window_symbols(words[700:900], 50)
    assert (whole[700:851] == part[:151]).all()
