import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from souk.llm import exact_dedup, simhash, vector_links
from souk.llm.components import connected_components

SCHEMA = "doc_id long, text string, kept string, id string"


def docs_of(spark, rows):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)


def brute_components(ids, linked):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(ids, 2):
        if linked(a, b):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {i: root(i) for i in ids}


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(200, 230)] + [(5, 5), (200, 5)]
    got = dict(connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect())
    assert got == {i: 100 for i in range(100, 161)} | {5: 5} | {i: 5 for i in range(200, 230)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_exact_copies_ignore_ascii_case_only(spark):
    rows = [(1, "One text"), (2, "ONE TEXT"), (3, "É"), (4, "é"), (5, None), (6, ""), (7, "x" * 200_000), (7, "x" * 200_000)]
    got = {(r.id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_copies(docs_of(spark, rows)).collect()}
    assert got == {(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 1, True), (5, 6, 2, False),
                   (6, 6, 2, True), (7, 7, 2, True)}
    kept = exact_dedup.drop_copies(docs_of(spark, rows))
    assert kept.columns == ["doc_id", "text", "kept", "id"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 6, 7]
    assert exact_dedup.find_copies(docs_of(spark, [])).count() == 0


def test_lower_casing_leaves_all_but_a_to_z(spark):
    texts = [None, "", "AbZ [`{@", "\x00A\x7f", "ÀÉ İΣ K ABC", "\U0001f600 Q\n", "ǅ ẞ Z"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.t for r in rows.select("i", exact_dedup.ascii_lower(F.col("t")).alias("t")).orderBy("i").collect()]
    assert got == ["".join(c.lower() if c.isascii() else c for c in t or "") for t in texts]


@pytest.mark.parametrize("drop, kept_id", [(exact_dedup.drop_copies, 9), (simhash.drop_near_duplicates, 5)])
def test_one_row_of_each_text_stays_where_ids_repeat_or_are_null(spark, drop, kept_id):
    a, b, c, d, e = ("red green blue", "one two three four", "sun moon", "north south", "salt and pepper")
    rows = [(5, a), (5, b), (9, a), (7, c), (7, c), (None, d), (3, d), (None, e), (None, e)]
    got = [(r.doc_id, r.text) for r in drop(docs_of(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted([(kept_id, a), (5, b), (7, c), (3, d), (None, e)], key=str)


def test_texts_that_share_a_digest_are_compared_in_full(spark):
    rows = [(1, "aa"), (2, "bb"), (3, "AA"), (4, "ccc")]
    found = exact_dedup.find_copies(docs_of(spark, rows), digest=lambda text: F.length(text).cast("string").cast("binary"))
    got = {(r.id, r.keep_id, r.group_size) for r in found.collect()}
    assert got == {(1, 3, 2), (3, 3, 2), (2, 2, 1), (4, 4, 1)}


def test_copy_state_lives_on_after_a_restart(spark, tmp_path):
    schema = "id long, digest binary, locator string"

    def feed(rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        session = exact_dedup._stream_session(spark)
        exact_dedup.update_classes(session.readStream.schema(schema).parquet(f"{tmp_path}/feed"),
                                   f"{tmp_path}/state", f"{tmp_path}/classes")

    feed([(1, b"a", "f"), (2, b"b", "f")])
    feed([(3, b"a", "g")])
    landed = spark.read.parquet(f"{tmp_path}/classes").where("digest = X'61'")
    assert {(r.group_size, r.keep_id, r.locator) for r in landed.collect()} == {(1, 1, "f"), (2, 3, "g")}


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(400)]
    base = [[words[i] for i in rng.integers(0, 400, 300)] for _ in range(25)]
    rows = [(0, None), (1, ""), (2, "one"), (3, "One"), (4, "two words")]
    for text in base:
        for changes in range(4):
            copy = list(text)
            for at in rng.integers(0, 300, changes):
                copy[at] = words[rng.integers(0, 400)]
            rows.append((len(rows), " ".join(copy)))
    prints = {i: simhash.fingerprint(t, 3) for i, t in rows}
    want = brute_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    found = simhash.near_duplicates(docs_of(spark, rows)).collect()
    assert {r.id: r.component for r in found} == want
    assert 0 < len(set(want.values())) < len(rows) - 10
    assert simhash.near_duplicates(docs_of(spark, [])).count() == 0


@pytest.mark.parametrize("bits, flipped", [(3, [63]), (3, [0, 63]), (3, [5, 62, 63]), (9, range(7, 15)), (12, range(7, 19))])
def test_shards_lose_no_pair(spark, bits, flipped):
    def signed(value):
        return value - 2**64 if value >= 2**63 else value

    near = simhash._VANTAGE[0] ^ 0b1111111  # seven bits from the first vantage point
    far = near ^ sum(1 << i for i in flipped)
    prints = spark.createDataFrame([(1, signed(near)), (2, signed(far))], "id long, fingerprint long")
    shards = simhash._shards(prints, bits).coalesce(1).sortWithinPartitions("shard")
    links = shards.mapInArrow(lambda batches: simhash._links(batches, bits), "a long, b long").collect()
    assert {frozenset(link) for link in links} == {frozenset((1, 2))}


@pytest.mark.parametrize("spread", [2, 6, 20])
def test_vantage_point_tree_finds_every_link(spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(0, 2**64, 40, dtype=np.uint64)
    prints = np.repeat(centres, 60)
    for _ in range(spread):
        prints ^= np.uint64(1) << rng.integers(0, 64, len(prints), dtype=np.uint64)
    prints = np.unique(prints)
    ids = np.arange(len(prints))
    forest = simhash.Forest(len(prints))
    before, simhash.BLOCK = simhash.BLOCK, 64
    try:
        simhash._connect(prints, ids, ids, 3, forest)
    finally:
        simhash.BLOCK = before
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    want = brute_components(ids.tolist(), lambda a, b: near[a, b])
    roots = forest.roots(ids)
    assert len({(int(r), want[i]) for i, r in zip(ids.tolist(), roots)}) == len(set(want.values())) == len(set(roots))


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    points = np.repeat(centres, 25, axis=0) + rng.normal(size=(300, 16)) * 0.22
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(points)]
    rows += [(1000 + i, rows[0][1], 0) for i in range(5)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    rows += [(2000 + i, v, 0) for i, v in enumerate(odd)] + [(3000, rows[0][1], None), (3001, [1.0, 0.0], 0)]
    before, vector_links.BLOCK_ROWS, vector_links.LEAF_ROWS = (vector_links.BLOCK_ROWS, vector_links.LEAF_ROWS), 40, 8
    try:
        table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
        found = {r.id: (r.n_links, r.component) for r in vector_links.link_vectors(table).collect()}
    finally:
        vector_links.BLOCK_ROWS, vector_links.LEAF_ROWS = before
    usable = [r for r in rows if r[0] < 2000]
    units = np.array([r[1] for r in usable])
    units /= np.linalg.norm(units, axis=1)[:, None]
    labels = np.array([r[2] for r in usable])
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    place = {r[0]: i for i, r in enumerate(usable)}
    groups = brute_components(list(place), lambda a, b: near[place[a], place[b]])
    want = {i: (int(near[place[i]].sum()) - 1, groups[i]) for i in place} | {r[0]: (0, r[0]) for r in rows if r[0] >= 2000}
    assert found == want
    assert sum(n for n, _ in want.values()) > 100


def test_bit_set_rules_out_only_absent_keys(spark):
    from souk.llm.rows import may_be_in

    rows = spark.range(20_000).selectExpr("id", "unhex(sha2(string(id), 256)) as digest")
    keys = rows.where("id % 10 = 0")
    passed = {r.id for r in rows.where(may_be_in(keys, "digest")(rows.digest)).collect()}
    assert passed >= set(range(0, 20_000, 10)) and len(passed) < 2000 + 18_000 / 10
    assert rows.where(may_be_in(keys.limit(0), "digest")(rows.digest)).count() == 0
