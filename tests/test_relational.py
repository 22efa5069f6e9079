import random

from pyspark.sql import functions as F

from tallyspark.operators import relational as r
from tallyspark.operators.cleaning import apply_narrowing, cleaning_audit, narrow_numeric
from tallyspark.operators.outliers import flag_outside, iqr_fences, tail_fences, trim_below_quantiles


def _events(spark, hot=400):
    rng = random.Random(1)
    rows = [("hot", 20000 + rng.randint(0, 300)) for _ in range(hot)]
    rows += [(f"u{i % 7}", 20000 + rng.randint(0, 50)) for i in range(60)]
    rows += [(None, 20001), (None, 20003)]
    return spark.createDataFrame(rows, "player string, day int").withColumn("d", F.date_from_unix_date("day"))


def _expected_gaps(df):
    pdf = df.toPandas()
    out = {}
    for key, grp in pdf.groupby(pdf.player.fillna("<null>")):
        days = sorted(grp.day)
        out[key] = sorted([None] + [b - a for a, b in zip(days, days[1:])], key=lambda x: (x is not None, x))
    return out


def _got_gaps(res):
    pdf = res.toPandas()
    out = {}
    for key, grp in pdf.groupby(pdf.player.fillna("<null>")):
        vals = [None if v != v else int(v) for v in grp.gap_days]
        out[key] = sorted(vals, key=lambda x: (x is not None, x))
    return out


def test_gap_days_of_a_hot_player(spark):
    df = _events(spark)
    expected = _expected_gaps(df)
    assert _got_gaps(r.gap_days(df, "player", "d")) == expected


def test_group_sizes_and_top(spark):
    df = _events(spark, hot=30)
    sized = {(x.player, x.group_size) for x in r.attach_group_size(df, "player").collect()}
    assert ("hot", 30) in sized and (None, None) in sized
    dist = {x.rows_per_key: x.keys for x in r.group_size_distribution(df, "player").collect()}
    assert dist[30] == 1 and sum(dist.values()) == 8
    top = r.restrict_to_top(df, "player", F.count(F.lit(1)), 1)
    assert {x.player for x in top.collect()} == {"hot"}


def test_join_helpers(spark):
    users = spark.createDataFrame([("a", 1), ("b", 5)], "u string, start int")
    acts = spark.createDataFrame([("a", 0), ("a", 1), ("a", 3), ("b", 4), ("c", 9)], "u string, t int")
    got = sorted((x.u, x.t) for x in r.join_on_or_after(users, acts, "u", "start", "t").collect())
    assert got == [("a", 1), ("a", 3)]
    joined = r.join_left_suffixed(users, spark.createDataFrame([("a", 7)], "u string, start int"), ["u"])
    assert set(joined.columns) == {"u", "start", "start_right"}
    keys = sorted(x.key for x in r.intersect_keys(users, "u", acts, "u").collect())
    assert keys == ["a", "b"]


def test_pivots_and_levels(spark):
    df = spark.createDataFrame(
        [("A", "ios", "u1"), ("A", "ios", "u1"), ("A", "web", "u2"), ("B", "ios", "u3")], "arm string, device string, user string"
    )
    wide = {x.device: x for x in r.pivot_distinct(df, "device", "arm", "user", ["A", "B"]).collect()}
    assert wide["ios"].A == 1 and wide["ios"].B == 1 and wide["web"].B is None
    shares = {x.device: x for x in r.crosstab_shares(df, "device", "arm", ["A", "B"]).collect()}
    assert abs(shares["ios"].A - 2 / 3) < 1e-12
    levels = spark.createDataFrame([("ios",), ("web",), ("tv",)], "device string")
    agg = {x.device: x.n for x in r.aggregate_all_levels(df, levels, "device", [F.count(F.lit(1)).alias("n")]).collect()}
    assert agg == {"ios": 3, "web": 1, "tv": None}
    first = r.first_non_null(
        spark.createDataFrame([("g", None, 1), ("g", "x", 2), ("g", "y", 3)], "g string, v string, o int"), "v", ["g"], "o"
    ).first()
    assert first.v == "x"


def test_fences_and_trim(spark):
    vals = [float(x) for x in range(1, 101)] + [1000.0]
    df = spark.createDataFrame([(v, None if v == 50 else v) for v in vals], "x double, y double")
    f = iqr_fences(df, "x").first()
    assert f.q1 == 26.0 and f.q3 == 76.0 and f.upper == 151.0
    flagged = flag_outside(df, "x", iqr_fences(df, "x"))
    assert flagged.where("outlier").count() == 1
    t = tail_fences(df, "x").first()
    assert t.lower == 0.0 and t.upper > t.p_upper
    kept = trim_below_quantiles(df, {"x": 0.99, "y": 0.99}, {"x": 0.01}, keep_null=["y"])
    xs = sorted(x.x for x in kept.collect())
    assert xs[0] == 3.0 and xs[-1] == 99.0 and 50.0 in xs and 1000.0 not in xs and 100.0 not in xs


def test_audit_and_narrowing(spark):
    before = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (300.0,)], "v double")
    audit = cleaning_audit(before, before.dropDuplicates()).first()
    assert (audit.rows_before, audit.rows_after, audit.removed) == (4, 3, 1)
    narrowed = apply_narrowing(before, narrow_numeric(before, ["v"]))
    assert dict(narrowed.dtypes)["v"] == "smallint"


def test_impute_group_mean_matches_python(spark):
    from tallyspark.operators.cleaning import impute_group_mean

    rng = random.Random(21)
    rows = []
    for i in range(400):
        # a hot group, a NULL-key group and a group whose values are all missing
        key = "hot" if i < 250 else (None if i < 300 else ("empty" if i < 310 else f"k{i % 9}"))
        a = None if key == "empty" or rng.random() < 0.2 else float(rng.randint(0, 50))
        b = None if key == "empty" or rng.random() < 0.3 else float(rng.randint(0, 9))
        rows.append((i, key, a, b))
    df = spark.createDataFrame(rows, "id long, g string, a double, b double")
    got = {r.id: (r.g, r.a, r.b) for r in impute_group_mean(df, ["a", "b"], ["g"]).collect()}
    assert len(got) == len(rows)

    def mean(key, pos):
        vals = [r[pos] for r in rows if r[1] == key and r[pos] is not None]
        return sum(vals) / len(vals) if vals else None

    for i, key, a, b in rows:
        want_a = a if a is not None else mean(key, 2)
        want_b = b if b is not None else mean(key, 3)
        g, got_a, got_b = got[i]
        assert g == key
        for want, have in ((want_a, got_a), (want_b, got_b)):
            assert (want is None and have is None) or abs(want - have) < 1e-9


def test_previous_value_stitches_many_sorted_partitions(spark, many_partitions):
    rng = random.Random(8)
    rows = []
    # a hot entity spread over many partitions, small ones, a NULL entity and NULL values
    for i in range(1500):
        ent = "hot" if i < 900 else (None if i < 960 else f"e{rng.randrange(40)}")
        val = None if rng.random() < 0.1 else rng.randint(0, 10_000)
        rows.append((ent, i, val))
    df = spark.createDataFrame(rows, "ent string, seq long, val long").repartition(13)
    expected = {}
    by_entity = {}
    for ent, seq, val in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1])):
        expected[seq] = by_entity.get(ent, (False, None))[1] if ent in by_entity else None
        by_entity[ent] = (True, val)
    got = {x.seq: x.prev for x in r.previous_value(df, "ent", "seq", "val", "prev").collect()}
    assert got == expected
