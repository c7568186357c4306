from crowd_analytics.operators import generate as gen


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_points_repeatable_and_uniform(spark):
    a = gen.generate_points(spark, 3000, 0, 5000, 42)
    b = gen.generate_points(spark, 3000, 0, 5000, 42).repartition(7)
    assert _rows(a) == _rows(b)
    rows = _rows(a)
    assert [r[0] for r in rows] == list(range(3000))
    xs = [r[1] for r in rows]
    ys = [r[2] for r in rows]
    assert all(0 <= v <= 5000 and v == int(v) for v in xs + ys)
    assert abs(sum(xs) / 3000 - 2500) < 125 and abs(sum(ys) / 3000 - 2500) < 125
    assert _rows(gen.generate_points(spark, 3000, 0, 5000, 7)) != rows


def test_seeds(spark):
    rows = _rows(gen.generate_seeds(spark, 42))
    assert 2 <= len(rows) <= 20
    assert [r[0] for r in rows] == list(range(len(rows)))
    assert all(0 <= r[1] <= 10000 and 0 <= r[2] <= 10000 for r in rows)
    assert _rows(gen.generate_seeds(spark, 42)) == rows


def test_attendees_shares(spark):
    df = gen.generate_attendees(spark, 1_500_000, 100, 0.05, 42)
    stats = df.groupBy("table_id").count().collect()
    assert len(stats) == 100 and all(14000 <= r["count"] <= 16000 for r in stats)
    sick = df.filter("test = 'sick'").count()
    assert abs(sick / 1_500_000 - 0.05) <= 0.001
    assert df.filter("id = 'p1500000' and name = 'Person_1500000'").count() == 1
    assert set(r.test for r in df.select("test").distinct().collect()) == {"sick", "not-sick"}


def test_customers_and_purchases(spark):
    c = gen.generate_customers(spark, 500, 42).collect()
    assert sorted(r.cust_id for r in c) == list(range(1, 501))
    assert all(18 <= r.age <= 100 and 1000 <= r.salary <= 10000 for r in c)
    assert all(r.name and r.address and "," not in r.name + r.address and "\n" not in r.address for r in c)
    p = gen.generate_purchases(spark, 3000, 500, 42)
    rows = p.collect()
    assert sorted(r.trans_id for r in rows) == list(range(1, 3001))
    assert all(1 <= r.cust_id <= 500 and 10 <= r.trans_total <= 2000 and 1 <= r.trans_num_items <= 15
               for r in rows)
    assert all(20 <= len(r.trans_desc.split(" ")) <= 50 and "," not in r.trans_desc for r in rows)
    assert _rows(p) == _rows(gen.generate_purchases(spark, 3000, 500, 42).repartition(5))
    assert str(p.schema["trans_total"].dataType) == "DecimalType(12,2)"
