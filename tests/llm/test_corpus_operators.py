"""The training-data operators against brute force, on small rows with nulls, ties, repeats and clashing column names."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from labweave.llm import jaccard_join
from labweave.llm.blocks import pair_blocks
from labweave.llm.jaccard_join import jaccard_components
from labweave.llm.language_id import fit, identify_languages, label_texts
from labweave.llm.license_scan import scan_licenses
from labweave.llm.main_text import extract_main_text
from labweave.llm.merge_automaton import MergeAutomaton, encode_documents
from labweave.llm.packing import pack_documents, plan_slots
from labweave.llm.quality_rules import apply_rules, judge_documents
from labweave.llm.substring_dedup import remove_repeats
from labweave.llm.url_filter import RULES, judge_urls
from labweave.llm.vector_dedup import find_leaves, grow_forest, link_vectors, unit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, source string, component string, block string, part string, host string, row string, n_chars long"


def tokenizer_file(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/{name}"


def made_texts() -> list[str | None]:
    """Invented texts: random ones, edited copies, a shared passage, and odd ones."""
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(400)]
    texts: list[str | None] = [" ".join(rng.choices(vocabulary, k=rng.randint(60, 200))) for _ in range(20)]
    passage = " ".join(rng.choices(vocabulary, k=70))
    for source in range(6):
        words = texts[source].split()
        words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
        texts.append(" ".join(words[:20]) + "\n" + passage + "\n" + " ".join(words[20:40]))
    return [*texts, texts[3], texts[3], None, "", " \n\t ", "one", "one", "Two Words", "a " * 300, "a " * 301, "é" * 30_000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, text, f"s{k % 2}", "x", "x", "x", "x", "x", None) for k, text in enumerate(made_texts())]
    rows.append((None, "no id " * 60, None, None, None, None, None, None, None))
    return spark.createDataFrame(rows, DOCUMENTS)


def components(nodes, linked) -> dict:
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_jaccard_components_match_all_pairs(documents, width, percent):
    sets = {}
    for k, text in enumerate(made_texts()):
        words = WORD.findall((text or "").lower())
        sets[k] = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = components(sets, linked)
    got = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in jaccard_components(documents, width, percent).collect()}
    assert got.pop(None)[1] is None
    assert got == {k: (len(sets[k]), root[k]) for k in sets}


def test_a_common_phrase_makes_no_group_of_documents_to_compare(spark, monkeypatch):
    rng, notice = random.Random(9), " ".join(f"notice{k}" for k in range(12))
    texts = [f"{notice} " + " ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randint(20, 60))) for _ in range(600)]
    texts.append(f"{texts[0]} more")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    compared = []

    def counted(members, *others):
        compared.append(members.count())
        return pair_blocks(members, *others)

    monkeypatch.setattr(jaccard_join, "pair_blocks", counted)
    tied = jaccard_components(documents, 5, 80).where("doc_id <> component_id").collect()
    assert [(row["doc_id"], row["component_id"]) for row in tied] == [(600, 0)]
    assert max(compared) < 20


def test_remove_repeats_matches_window_lookup(documents):
    words = {k: WORD.findall(text or "") for k, text in enumerate(made_texts())}
    first: dict = {}
    for k, own in words.items():
        for at in range(len(own) - 49):
            first.setdefault(tuple(own[at : at + 50]), k)
    got = {row["doc_id"]: row for row in remove_repeats(documents).collect()}
    assert got.pop(None)["n_removed"] == 0
    removed = 0
    for k, own in words.items():
        gone = {i for at in range(len(own) - 49) if first[tuple(own[at : at + 50])] < k for i in range(at, at + 50)}
        kept = [word for i, word in enumerate(own) if i not in gone]
        removed += len(gone)
        assert (got[k]["n_words"], got[k]["n_removed"]) == (len(own), len(gone))
        assert got[k]["kept_sha256"] == hashlib.sha256(" ".join(kept).encode()).hexdigest()
        assert WORD.findall(got[k]["text"] or "") == kept
    assert removed > 500


def test_passages_go_from_all_places_of_a_document_that_repeats_itself(spark):
    rng, rows = random.Random(8), []
    for k in range(0, 40, 2):
        passage, between = ([f"{name}{k}x{rng.randrange(10**6)}" for _ in range(100)] for name in "pb")
        rows += [(k, " ".join(passage[:70])), (k + 1, " ".join(passage + between + passage))]
    got = {row["doc_id"]: row["n_removed"] for row in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: 140 * (k % 2) for k in range(40)}


def test_merge_automaton_encodes_like_the_library_and_decodes_back():
    path = tokenizer_file("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        automaton = MergeAutomaton(file.read())
    library, rng = Tokenizer.from_file(path), random.Random(1)
    labels = [label.decode(errors="ignore") for label in automaton.tokens]
    texts = ["".join(rng.choices(labels, k=5)) for _ in range(3000)] + ["".join(rng.choices("ab \n\t'sé漢🙂\x85<|>19", k=25)) for _ in range(3000)]
    texts += ["a" * k for k in range(40)] + [" " * k + "x" for k in range(40)] + ["", "x<|endoftext|> y", *filter(None, made_texts())]
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        ids = automaton.encode(text)
        assert ids == expected.ids
        assert automaton.decode(ids) == text


def best_fit(lengths: list[int], capacity: int) -> int:
    """Sequences that best fit opens when it places one piece after another, longest first."""
    free: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in free if room >= length]
        if fitting:
            free.remove(min(fitting))
        free.append((min(fitting) if fitting else capacity) - length)
    return len(free)


def test_packing_places_every_piece_without_gaps(documents):
    capacity = 64
    rows = pack_documents(documents, tokenizer_file("word_bpe_49k.json"), capacity).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        pieces[row["doc_id"]].append((row["piece"], row["start"], row["length"]))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= capacity
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for k, text in enumerate(made_texts()):
        size = len(library.encode(text or "", add_special_tokens=False).ids) + 1
        assert sorted(pieces[k]) == [(i, i * capacity, min(capacity, size - i * capacity)) for i in range(-(-size // capacity))]
    assert len(sequences) == best_fit([row["length"] for row in rows], capacity)


def test_plan_covers_each_rank_once():
    rng = random.Random(2)
    for _ in range(50):
        counts = {rng.randint(1, 40): rng.randint(1, 300) for _ in range(rng.randint(1, 12))}
        ranks = Counter()
        for length, low, high, *_ in plan_slots(counts, 40):
            ranks[length] += high - low
        assert ranks == counts


def test_languages_are_recognised_on_unseen_text(spark):
    rng = random.Random(3)
    parts = {"aa": ["ka", "tor", "min", "ush"], "bb": ["ble", "sch", "ein", "oo"]}  # two made-up languages
    rows = [(k, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang) for k in range(80) for lang in parts]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(900, None, "aa"), (901, "12 34 !", None), (902, "", "bb")], table.schema)
    got = identify_languages(table.where("doc_id >= 40").unionByName(odd), table.where("doc_id < 40")).collect()
    truth = defaultdict(Counter)
    for k, _, lang in rows:
        truth[k][lang] += 1
    found = defaultdict(Counter)
    for row in got:
        assert 0 <= row["score"] <= 1
        found[row["doc_id"]][row["lang_pred"]] += 1
    assert all(found[k] == truth[k] for k in range(40, 80))
    assert all(found[k] == Counter(["und"]) for k in (900, 901, 902))


def test_all_of_a_text_without_spaces_counts():
    rng = random.Random(6)
    parts = {"aa": ["ka", "tor", "min", "ush"], "bb": ["ble", "sch", "ein", "oo"]}  # two made-up languages
    made = {lang: ["".join(rng.choices(own, k=60)).encode() for _ in range(100)] for lang, own in parts.items()}
    model = fit(made["aa"] + made["bb"], ["aa"] * 100 + ["bb"] * 100)
    mixed = [made["aa"][k][:24] + made["bb"][k] + made["aa"][k][-24:] for k in range(20)]
    assert label_texts(mixed, model, {}, np.empty((0, 2), dtype=np.float32))[0] == ["bb"] * 20


def test_url_rules_and_addresses(spark):
    urls = ["http://A.Example.NET/en/x?q#f", "https://example.net/de/1", "http://x.org/fr/", "http://notexample.com/de/", "http://sub.example.com/de/y", None, "no address"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([("http://casino.example/bonus", "block"), ("http://library.example/books", "allow")], "url string, verdict string")
    got = {row["page_id"]: row for row in judge_urls(table, labelled, RULES).collect()}
    assert (got[0]["host"], got[0]["path"], got[0]["rule"], got[0]["verdict"]) == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert [got[k]["rule"] for k in range(1, 7)] == ["net/", "org/fr/", None, "example.com/de/", None, None]
    assert [got[k]["host"] for k in (5, 6)] == ["", ""]


def test_main_text_without_site_template(spark):
    page = (
        "<html><head><title>T</title></head><body><header>Site</header><nav>Menu</nav><div class='cookie-notice'>OK?</div>{site}"
        "<div><h1>Title {k}</h1><p>First &amp; <b>bold</b><br>line {k}<p>Second\n  line {k}</div><section id=comments><p>Nice!</section>"
        "<script>var a='</p>';</script><form>Send</form><footer>End</footer></body></html>"
    )
    rows = [(k, "http://a.example/x", page.format(k=k, site="<div><p>Read our terms</p></div>")) for k in range(9)] + [(20, None, None), (21, "x", ""), (22, "x", "plain <p")]
    got = {row["page_id"]: row for row in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[4]["text"] == "Title 4\n\nFirst & bold line 4\n\nSecond line 4"
    assert got[4]["n_chars"] == len(got[4]["text"])
    assert [got[k]["text"] for k in (20, 21)] == ["", ""]


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.05, base[:5], 3 * base[:3]])
    rows = [(k, vector.tolist(), "x") for k, vector in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [0.0] * 16, "x"), (902, [float("nan")] * 16, "x"), (903, [None] * 16, "x"), (904, [1.0], "x")]
    got = {row["vec_id"]: tuple(row)[1:] for row in link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, leaf string")).collect()}
    near = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = [(int(a), int(b)) for a, b in np.argwhere(near @ near.T >= 0.95) if a != b]
    root, links = components(range(len(vectors)), pairs), Counter(a for a, _ in pairs)
    assert got == {k: (links[k], root[k], root[k] == k) for k in root} | {k: (0, k, True) for k in range(900, 905)}


def test_vectors_that_only_a_later_one_ties_share_a_component(spark):
    angles = {1: 0.0, 2: 0.6, 3: 0.3, 4: 2.0}  # 3 lies between 1 and 2, which are too far apart to link
    rows = [(k, [float(np.cos(angle)), float(np.sin(angle))]) for k, angle in angles.items()]
    got = {row["vec_id"]: tuple(row)[1:] for row in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {1: (1, 1, True), 2: (1, 1, False), 3: (2, 1, False), 4: (0, 4, True)}


@pytest.mark.parametrize("cosine", [0.955, 0.97])
def test_links_within_a_large_loose_group_meet_in_a_leaf(cosine):
    rng = np.random.default_rng(5)
    vectors = unit(rng.normal(size=(20_000, 64)))
    group = vectors[:6_000] = unit(vectors[0] + rng.normal(size=(6_000, 64)) * np.sqrt((1 / cosine - 1) / 64))
    met = np.zeros((1_000, 6_000), dtype=bool)
    for tree in grow_forest(vectors, len(vectors)):
        for _, rows in find_leaves(tree, group):
            met[np.ix_(rows[rows < 1_000], rows)] = True
    linked = group[:1_000] @ group.T >= 0.95
    assert linked.sum() > 1_000_000
    assert met[linked].mean() > 0.99


def test_quality_measures_and_boilerplate(spark, documents):
    got = {row["doc_id"]: row for row in judge_documents(documents).collect()}
    for k, text in enumerate(made_texts()):
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        covered = {i + j for i, window in enumerate(windows) if seen[window] > 1 for j in range(3)}
        assert (got[k]["n_words"], got[k]["word_chars"], got[k]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert got[k]["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
    rows = [(k, " ".join(f"u{k}x{i}" for i in range(80)) + "\n Shared LINE here", "h") for k in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1L as n_chars", "'en' as lang")
    kept = {row["doc_id"]: row for row in apply_rules(table).collect()}
    assert len(kept) == 20
    assert [k for k, row in kept.items() if "Shared" in row["text"]] == [0]
    assert kept[5]["n_chars"] == len(kept[5]["text"])


def test_boilerplate_is_found_on_large_hosts(spark):
    rows = [(k, " ".join(f"u{k}x{i}" for i in range(60)) + ("\nShared line" if k % 25 == 0 else ""), "h") for k in range(500)]
    rows += [(k, "\n".join(f"v{i}" for i in range(60)), "h") for k in range(500, 520)]  # copies of one text don't make its lines boilerplate
    got = {row["doc_id"]: row["removed_lines"] for row in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert sorted(k for k, lines in got.items() if lines) == list(range(25, 500, 25))


def test_licenses_are_found_and_inherited(spark):
    rows = [
        (1, "p/LICENSE", "Released under the MIT License."), (2, "p/a/b.c", "int x;"), (3, "p/a/c.c", "// Licensed under the Apache License, Version 2.0\nint y;"),
        (4, "q/d.c", None), (5, None, ""), (6, "p/e/LICENSE", "Licensed under CC BY-NC 4.0."), (7, "p/e/f/g", "text"),
    ]
    got = {row["file_id"]: (row["license"], row["inherited_from"]) for row in scan_licenses(spark.createDataFrame(rows, "file_id long, path string, text string")).collect()}
    assert got == {1: ("MIT", None), 2: ("MIT", "p"), 3: ("Apache-2.0", None), 4: (None, None), 5: (None, None), 6: ("CC-BY-NC-4.0", None), 7: ("CC-BY-NC-4.0", "p/e")}


def test_licenses_are_found_among_many_notices_and_in_full_texts(spark):
    # names and notices are made up for the test
    own = {
        "// Copyright 2020 Jane Doe\n// Released under the MIT License by Jane Doe and friends": "MIT",
        "MIT License\n\nCopyright (c) 2021 Jane Doe\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software": "MIT",
        "  GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n use the GNU Lesser General Public License, version 3\ninstead": "GPL-3.0",
        "  Apache License\n  Version 2.0, January 2004\n TERMS AND CONDITIONS": "Apache-2.0",
        "Copyright Jane Doe\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted": "BSD-3-Clause",
        "This work is licensed under our company license": None,
    }
    usual = ["Released under the MIT License.", "Licensed under CC BY 4.0.", "Licensed under the BSD License", "Copyright Some One"]
    rows = [(k, f"d/{k}", text) for k, text in enumerate([*own, *usual * 500])]
    got = {row["file_id"]: row["license"] for row in scan_licenses(spark.createDataFrame(rows, "file_id long, path string, text string")).collect()}
    assert [got[k] for k in range(len(own))] == list(own.values())


def test_empty_tables_give_empty_results(spark, documents):
    empty = documents.where("false").selectExpr("*", "'en' as lang")
    byte_file, word_file = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("word_bpe_49k.json")
    for result in (
        jaccard_components(empty), remove_repeats(empty), identify_languages(empty, empty), judge_documents(empty), encode_documents(empty, byte_file), pack_documents(empty, word_file),
        extract_main_text(empty.selectExpr("doc_id as page_id", "text as url", "text as html")),
        link_vectors(empty.selectExpr("doc_id as vec_id", "array(1D) as embedding")),
        scan_licenses(empty.selectExpr("doc_id as file_id", "text as path", "text")),
    ):
        assert result.count() == 0
