"""Vector codes, hard negatives and fingerprints against brute force.  All vectors and texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm import fingerprints as fp
from barwise.llm.hard_negatives import by_falling_sum, hard_negatives
from barwise.llm.vector_codes import vector_codes

VECTORS = "vec_id bigint, embedding array<float>, label int, code string, k int"


def vectors(n: int, length: int, seed: int = 1) -> list[tuple]:
    draw = np.random.default_rng(seed)
    rows = np.round(draw.normal(0, 0.2, (n, length)), 2)  # rounded, so that distances tie
    return [(i, rows[i].tolist(), int(draw.integers(0, 3)), "x", 0) for i in range(n)]


@pytest.fixture(scope="module")
def odd_vectors():
    """Ties, repeated vectors, and rows without a usable vector, id or label."""
    rows = vectors(300, 8)
    rows += [(300 + i, rows[5][1], rows[5][2], "x", 0) for i in range(30)]
    unusable = [None, [], [0.1] * 7 + [None], [0.1] * 7 + [float("nan")], [0.1] * 7 + [float("inf")], [0.1] * 5, [1e30] * 8]
    return rows + [(400 + i, v, 1, "x", 0) for i, v in enumerate(unusable)]


def test_codes_equal_plain_training(spark, odd_vectors):
    usable = [r for r in odd_vectors if r[0] < 400]
    x = np.floor(1024 * np.array([r[1] for r in usable], np.float32).astype(float)).astype(np.int64).reshape(len(usable), 2, 4)
    books = x[:20].transpose(1, 0, 2).copy()

    def assign():
        away = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        return away.argmin(axis=2), away.min(axis=2)

    for _ in range(3):
        near, _ = assign()
        for part in range(2):
            for entry in np.unique(near[:, part]):
                members = x[near[:, part] == entry, part]
                books[part, entry] = members.sum(axis=0) // len(members)
    near, errors = assign()
    df = spark.createDataFrame([(*r[:2], None if r[2] == 2 else r[2], *r[3:]) for r in odd_vectors], VECTORS).repartition(5)
    found = {r.vec_id: r for r in vector_codes(df, parts=2, entries=20, rounds=3).collect()}
    assert {i: (r.code, r.error) for i, r in found.items()} == {r[0]: (bytes(c.astype(np.uint8)).hex(), e) for r, c, e in zip(usable, near, errors.sum(axis=1).tolist())}
    unlabelled = [r[0] for r in usable if r[2] == 2]
    assert {found[i].label_error for i in unlabelled} == {sum(found[i].error for i in unlabelled)}
    assert found[0].codebooks_sha256 == hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()


def test_codes_of_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, -0.25, 1.0], None, "x", 0), (1, [0.5, -0.25, 1.0], None, "x", 0)], VECTORS)
    assert [(r.code, r.error, r.label_error) for r in vector_codes(df).collect()] == [("00000000", 0, 0)] * 2
    assert vector_codes(df.where("false")).count() == 0


def test_pairs_come_by_falling_sum():
    a, b = np.array([3.0, -1.0, 3.0, 0.5]), np.array([2.0, 2.0, -7.0])
    found = list(by_falling_sum(a, b))
    assert sorted((i, j) for i, j, _ in found) == [(i, j) for i in range(4) for j in range(3)]
    assert [s for *_, s in found] == sorted((x + y for x in a for y in b), reverse=True)


@pytest.mark.parametrize("length", [1, 8])
def test_negatives_equal_brute_force(spark, odd_vectors, length):
    rows = odd_vectors if length == 8 else vectors(60, 1)
    usable = [r for r in rows if r[0] < 400]
    x = np.floor(256 * np.array([r[1] for r in usable], np.float32).astype(float)).astype(np.int64)
    want = set()
    for k in range(0, len(usable), 10):
        scores = (x @ x[k]).tolist()
        order = sorted(range(len(usable)), key=lambda j: (-scores[j], usable[j][0]))
        for p in [j for j in order if j != k and usable[j][2] == usable[k][2]][:5]:
            hard = [j for j in order if usable[j][2] != usable[k][2] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]][:5]
            want |= {(usable[k][0], usable[p][0], i + 1, usable[j][0], scores[p], scores[j]) for i, j in enumerate(hard)}
    extra = [(None, usable[0][1], 1, "x", 0), (500, usable[0][1], None, "x", 0)]
    df = spark.createDataFrame(rows + extra, VECTORS).repartition(3)
    assert {tuple(r) for r in hard_negatives(df, "vec_id % 10 = 0 and vec_id < 400").collect()} == want
    assert want and hard_negatives(df.where("false"), "true").count() == 0


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + fp.WIDTH]) for i in range(max(1, len(words) - fp.WIDTH + 1))} if words else set()


def test_fingerprints_estimate_likeness(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(9000)]
    texts = [None, "", " \n\t", "One two", "one  TWO", " ".join(words[:150]), " ".join(words[50:200]), " ".join(words[:8000]), " ".join(words[2000:9000]), " ".join(words[:8000])]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    made = fp.add_fingerprint(spark.createDataFrame(rows, "id int, text string, words string, a string"), "text", "own").checkpoint()
    assert made.columns == ["id", "text", "words", "a", "own"]
    own = {r.id: r for r in made.select("id", "own", fp.distinct_shingles("own").alias("n"), fp.as_text("own").alias("text")).collect()}
    assert [len(own[i].own) for i in range(5)] == [0, 0, 0, 1, 1] and own[3].text == own[4].text and own[7].text == own[9].text
    for i, text in enumerate(texts):
        exact = len(shingles(text))
        assert own[i].n == exact if exact < fp.SIZE else abs(own[i].n / exact - 1) < 0.2
    a, b = made.select(F.col("id").alias("i"), F.col("own").alias("a")), made.select(F.col("id").alias("j"), F.col("own").alias("b"))
    pairs = a.join(b, F.col("i") <= F.col("j")).select("i", "j", fp.resemblance("a", "b").alias("near"), fp.containment("a", "b").alias("inside"))
    for r in pairs.collect():
        x, y = shingles(texts[r.i]), shingles(texts[r.j])
        tolerance = 1e-9 if len(x | y) < fp.SIZE else 0.12
        assert abs(r.near - (len(x & y) / len(x | y) if x | y else 1)) <= tolerance
        if 2 * len(x) >= len(y) and x:  # of a text far shorter than the other too few hashes are comparable
            assert abs(r.inside - len(x & y) / len(x)) <= tolerance


def test_fingerprints_of_parts_merge(spark):
    draw = random.Random(4)
    texts = [" ".join("".join(draw.choices("abc", k=3)) for _ in range(90)) for _ in range(20)]
    rows = spark.createDataFrame([(i % 2, t) for i, t in enumerate(texts)] + [(2, None)], "part int, text string")
    merged = {r.part: r.own for r in fp.merge_fingerprints(fp.add_fingerprint(rows, "text", "own"), ["part"], "own").collect()}
    hashes = [r.own for r in fp.add_fingerprint(rows, "text", "own").collect()]
    assert merged == {p: sorted({h for own in hashes[p:20:2] for h in own})[: fp.SIZE] for p in (0, 1)}
    two = spark.createDataFrame([(hashes[0], hashes[1])], "a array<bigint>, b array<bigint>").select(fp.merged("a", "b")).first()[0]
    assert two == sorted({*hashes[0], *hashes[1]})[: fp.SIZE]
