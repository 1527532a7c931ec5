"""The dataset manifest against a tree built row by row."""

from __future__ import annotations

import hashlib

import pytest

from labweave.llm import merkle_manifest
from labweave.llm.merkle_manifest import build_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, node string, at string, tree string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    values = [None if value is None else str(value) for value in (*row[:4], text)]
    return sha(*["-" if value is None else f"{len(value.encode())}:{value}" for value in values])


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and the siblings of each leaf and of its ancestors."""
    paths, under, level = [[] for _ in leaves], [[k] for k in range(len(leaves))], leaves
    while len(level) > 1:
        runs = [range(k, min(k + 3, len(level))) for k in range(0, len(level), 3)]
        for run in runs:
            for node in run:
                for member in under[node]:
                    paths[member].append(("".join(level[k] for k in run if k < node), "".join(level[k] for k in run if k > node)))
        under = [[member for node in run for member in under[node]] for run in runs]
        level = [sha(*[level[k] for k in run]) for run in runs]
    return level[0], paths


def expected(rows) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    for name in names:
        groups[name].sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf(row, row[4])))
    trees = [tree([leaf(row, row[4]) for row in groups[name]]) for name in names]
    root, above = tree([subroot for subroot, _ in trees])
    found = []
    for name, (subroot, paths), upper in zip(names, trees, above, strict=True):
        for row, path in zip(groups[name], paths, strict=True):
            folded = leaf(row, row[5])
            for left, right in path + upper:
                folded = sha(left, folded, right)
            proof = sha(*[left + right for left, right in path + upper])
            found.append((row[0], leaf(row, row[4]), subroot, root, proof, folded, folded == root))
    return found


def made_rows(sizes: dict) -> list[tuple]:
    rows = []
    for source, size in sizes.items():
        for k in range(size):
            text = [f"text {k}\nof é {source}", "", None, "same"][k % 4]
            rows.append((1000 * len(rows) % 7919, source, None if k % 5 else "en", k, text, (text or "").replace("\n", "") if k % 2 else text, "x", "x", "x"))
    rows.append((None, "b", None, None, None, None, None, None, None))
    return [*rows, rows[0], rows[0]]


@pytest.mark.parametrize(("levels", "sizes"), [(6, {"a": 40, None: 1, "": 3, "é": 9, "z": 10}), (1, {"a": 90, "b": 27, None: 28, "c": 2}), (2, {"only": 100})])
def test_manifest_matches_a_tree_built_row_by_row(spark, monkeypatch, levels, sizes):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    monkeypatch.setattr(merkle_manifest, "BLOCK", 3**levels)
    rows = made_rows(sizes)
    got = build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), "received")
    columns = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.select(columns).collect()), key=repr) == sorted(expected(rows), key=repr)


def test_manifest_of_one_row_and_of_none(spark):
    row = (1, None, "en", 3, "abc", "abc", None, None, None)
    one = build_manifest(spark.createDataFrame([row], SCHEMA)).first()
    assert one["leaf"] == one["subroot"] == one["root"] == one["folded_root"] == leaf(row, "abc")
    assert one["path"] == [] and one["proof_sha256"] == sha("")
    assert build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
