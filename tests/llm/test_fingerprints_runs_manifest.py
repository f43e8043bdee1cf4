"""SimHash classes, periodic runs and the dataset manifest against brute force,
on small rows made up for these tests."""

import hashlib
import itertools
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tidewater.llm import manifest, periodic_runs, simhash_tiles

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, path string, tree string, component string, runs string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(2, 8))) for _ in range(n))


def texts() -> list[str | None]:
    loop = prose(1, 7)
    base = prose(2, 400).split()
    near = [" ".join([*base[:k], "other", *base[k + 1:]]) for k in range(0, 400, 20)]
    return [None, "", " \n\t ", "one", "One", "a b", "A  b", " ".join(base), *near, "x " * 5, "x " * 6, "X x " * 6, "a b " * 4,
            "a b " * 3 + "a", f"{prose(3, 50)} {loop} {loop} {loop} {loop} {prose(4, 9)}", f"{loop} " * 30 + "end",
            "ja ja ja nein " * 9 + "ja ja ja ja ja ja ja", "Größe x é " * 12, prose(5, 5000), "a b a b c " * 6 + "a a a a a a a b",
            ("0 1 1 0 1 0 0 1 " * 3 + "1 ") * 5]


@pytest.fixture(scope="module")
def rows():
    made = texts()
    table = [(k - 9, text, (None, "", "b", "B", "é")[k * k % 5], "p", "t", "c", "r") for k, text in enumerate(made)]
    return [*table, (None, made[7], "b", *"ptcr"), (None, None, None, *"ptcr"), (500, "alone", "only one", *"ptcr"), table[8]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def brute_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(docs, rows):
    prints = [brute_fingerprint(row[1]) for row in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            group = [group[a] if g == group[b] else g for g in group]
    smallest = {g: min((row[0] for row, h in zip(rows, group) if h == g and row[0] is not None), default=None) for g in group}
    got = sorted(map(tuple, simhash_tiles.near_duplicates(docs).collect()), key=str)
    assert got == sorted(((row[0], f"{p:016x}", smallest[g]) for row, p, g in zip(rows, prints, group)), key=str)
    assert len(set(group)) < len(set(prints))


def test_fingerprint_hash_is_that_of_spark(spark):
    assert spark.range(1).select(F.xxhash64(F.lit("größe b c"))).first()[0] % 2**64 == xxhash.xxh64_intdigest("größe b c", 42)


@pytest.mark.parametrize("parts", [4, 8, 16])
def test_close_pairs_are_all_found_once(spark, monkeypatch, parts):
    monkeypatch.setattr(simhash_tiles, "TILE", 16)
    draw = random.Random(parts)
    values = {0, 1, 2**63, 2**64 - 1}
    for _ in range(60):
        value = draw.getrandbits(64)
        values |= {value} | {value ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for _ in range(5)}
    balanced = {0x0F0F0F0F0F0F0F0F ^ 3 << 2 * k for k in range(32)} | {0x5555555555555555 ^ 3 << 2 * k for k in range(32)}
    values = sorted(values | balanced)  # the balanced ones share few tiles
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    got = [tuple(sorted((a % 2**64, b % 2**64))) for a, b in
           simhash_tiles.close_pairs(spark.createDataFrame(signed, "fingerprint long"), parts=parts).collect()]
    assert sorted(got) == [pair for pair in itertools.combinations(values, 2) if (pair[0] ^ pair[1]).bit_count() <= 2]


def brute_runs(words):
    runs = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period) and not any(
                    all(words[k] == words[k + q] for k in range(start, start + length - q)) for q in range(1, period)):
                runs.add((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def check_runs(got, text):
    words = WORD.findall(text or "")
    runs = brute_runs(words)
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    assert [tuple(run) for run in got["runs"]] == runs
    assert got["collapsed"] == " ".join(word for k, word in enumerate(words) if k not in gone)
    return runs


def test_runs_equal_brute_force(spark, docs, rows):
    got = {(row["doc_id"], row["collapsed"]): row for row in periodic_runs.collapse_runs(docs).collect()}
    found = 0
    for row in got.values():
        text = next(r[1] for r in rows if r[0] == row["doc_id"] and (r[0] is not None or bool(r[1]) == bool(row["collapsed"])))
        found += len(check_runs(row, text))
    assert found > 10
    draw = random.Random(7)
    # Few letters, so that runs are frequent, lie close and overlap.
    drawn = [(k, " ".join("".join(draw.choices("ab", k=draw.randint(1, 9))) * draw.randint(1, 9) for _ in range(6)).replace("", " "))
             for k in range(300)]
    table = spark.createDataFrame(drawn, "doc_id long, text string")
    assert sum(len(check_runs(row, drawn[row["doc_id"]][1])) for row in periodic_runs.collapse_runs(table).collect()) > 300


def test_run_figures(spark):
    table = spark.createDataFrame([(1, "a a a a a a a x b c b c b c b c"), (2, None), (3, "a b " * 4 + "c d " * 4)],
                                  "doc_id long, text string")
    got = {row["doc_id"]: tuple(row)[1:] for row in periodic_runs.run_figures(periodic_runs.collapse_runs(table)).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {1: (2, 8, 8, 2, 4000, sha("0,7,1\n8,8,2\n"), sha("a x b c")), 2: (0, None, None, None, None, sha(""), sha("")),
                   3: (2, 0, 8, 2, 4000, sha("0,8,2\n8,8,2\n"), sha("a b c d"))}


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def brute_tree(leaves):
    """The top of a tree, and per leaf its siblings' digests from the leaf up."""
    proofs, under = [""] * len(leaves), [[k] for k in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(k, min(k + 3, len(leaves))) for k in range(0, len(leaves), 3)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    proofs[leaf] += "".join(leaves[j] for j in run if j != k)
        leaves, under = [sha(*(leaves[k] for k in run)) for run in runs], [sum((under[k] for k in run), []) for run in runs]
    return leaves[0], proofs


@pytest.mark.parametrize("count", [0, 1, 2, 40])
def test_manifest_equals_brute_force(spark, docs, rows, count):
    rows = rows[:count]
    if count == 40:  # a source of several levels
        rows = rows + [(1000 + k, f"text {k}\n", "big", *"ptcr") for k in range(100)]
    table = spark.createDataFrame(rows, SCHEMA)
    columns = ["doc_id", "source", "text"]
    lost = F.replace("text", F.lit("\n"), F.lit(""))
    got = manifest.proofs(table.select("doc_id", "source", manifest.row_digest(*columns).alias("leaf"),
                                       manifest.row_digest("doc_id", "source", lost).alias("copy"))).drop("path").collect()
    sources = {}
    for doc_id, text, source, *_ in rows:
        leaf = sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, text)))
        sources.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf, "\n" not in (text or ""), doc_id))
    names = sorted(sources, key=lambda name: (name is not None, (name or "").encode()))
    trees = [brute_tree([leaf[2] for leaf in sorted(sources[name])]) for name in names]
    root, above = brute_tree([subroot for subroot, _ in trees]) if trees else ("", [])
    want = [(leaf[4], leaf[2], subroot, root, sha(own, up), leaf[3])
            for name, (subroot, proofs), up in zip(names, trees, above) for leaf, own in zip(sorted(sources[name]), proofs)]
    assert sorted([(*row[:5], row["verified"]) for row in got], key=str) == sorted(want, key=str)
    assert all((row["folded_root"] == row["root"]) == row["verified"] for row in got)


def test_empty_tables_give_empty_results(docs):
    assert simhash_tiles.near_duplicates(docs.limit(0)).count() == 0
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
