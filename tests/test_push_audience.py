import pytest

from apptrail.config import RunConfig
from apptrail.plans import publish
from apptrail.plans import push_audience as pa
from tests.compare import assert_same


@pytest.mark.parametrize("job,sql", [
    (pa.device_cohort_flags_job, pa.COHORT_FLAGS_SQL),
    (pa.push_labels_job, pa.PUSH_LABELS_SQL),
    (pa.push_labels_commented_job, pa.PUSH_LABELS_COMMENTED_SQL),
    (pa.cohort_members_job, pa.COHORT_MEMBERS_SQL),
    (pa.push_label_counts_job, pa.PUSH_LABEL_COUNTS_SQL),
])
@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_push_audience_matches_sql(spark, data_root, sf, job, sql):
    folder = f"{data_root}/{sf}"
    assert assert_same(job(spark, folder), folder, sql) > 0


def _flags(spark, combos):
    names = ["r", "n", "s", "t", "c", "m", "l3", "l6"]
    rows = [(f"d{i}",) + tuple(bool(combo >> k & 1) for k in range(8))
            for i, combo in enumerate(combos)]
    return spark.createDataFrame(rows, "did string, " + ", ".join(f"{n} boolean" for n in names))


def _expected(rules, flags):
    env = dict(flags)
    for cond, label in rules:
        if eval(cond.replace("AND", "and").replace("NOT", "not"), {}, env):
            return label
    return 0


@pytest.mark.parametrize("name", ["coded", "commented"])
def test_all_flag_combinations(spark, name):
    rules = pa.RULE_SETS[name]
    df = _flags(spark, range(256))
    got = {r.did: r.label for r in pa.push_labels(df, rules).collect()}
    names = ["r", "n", "s", "t", "c", "m", "l3", "l6"]
    for i in range(256):
        flags = {n: bool(i >> k & 1) for k, n in enumerate(names)}
        assert got[f"d{i}"] == _expected(rules, flags)


def test_coded_rule_table(spark):
    # Spot checks of the coded rule set written out by hand.
    cases = {
        # (r, n, s, t, c, m, l3, l6): label
        (0, 1, 0, 0, 0, 0, 0, 0): 1,
        (1, 1, 0, 0, 0, 0, 0, 0): 2,
        (1, 1, 1, 0, 1, 1, 0, 0): 3,
        (1, 1, 1, 0, 1, 0, 0, 0): 4,
        (1, 1, 1, 0, 0, 0, 1, 0): 5,
        (1, 1, 1, 1, 1, 1, 1, 1): 0,
        (0, 0, 0, 1, 0, 1, 0, 0): 3,
        (0, 0, 0, 1, 0, 0, 0, 0): 4,
        (0, 0, 0, 1, 1, 0, 0, 0): 5,
        (0, 0, 0, 1, 1, 0, 1, 0): 6,
        (0, 0, 0, 1, 1, 0, 1, 1): 0,
        (0, 0, 1, 0, 1, 1, 1, 1): 0,
    }
    combos = [sum(b << k for k, b in enumerate(key)) for key in cases]
    got = [r.label for r in pa.push_labels(_flags(spark, combos), pa.CODED_RULES)
           .orderBy("did").collect()]
    order = sorted(range(len(combos)), key=lambda i: f"d{i}")
    assert [got[order.index(i)] for i in range(len(combos))] == list(cases.values())


def test_label_transitions(spark):
    earlier = spark.createDataFrame([("same", 0), ("moved", 3), ("left", 0)], "did string, label int")
    later = spark.createDataFrame([("same", 0), ("moved", 0), ("joined", 1)], "did string, label int")
    rows = {tuple(r) for r in publish.label_transitions(earlier, later).collect()}
    assert rows == {("moved", 3, 0), ("left", 0, None), ("joined", None, 1)}
    assert {(d, new, old) for d, old, new in rows} == {
        tuple(r) for r in publish.label_transitions(later, earlier).collect()}
    assert publish.label_transitions(later, later).isEmpty()


def test_transitions_lead_from_one_published_run_to_the_next(spark, sf_mid):
    day_before = RunConfig(20240313)
    moved = {r.did: (r.old_label, r.new_label) for r in publish.push_label_transitions_job(spark, sf_mid).collect()}
    later = {r.did: r.label for r in pa.push_labels_job(spark, sf_mid).collect()}
    active_before = {r.did for r in pa.device_cohort_flags_job(spark, sf_mid, day_before).collect()}
    assert moved and all(new == later.get(did) and old != new for did, (old, new) in moved.items())
    assert {did for did, (old, _) in moved.items() if old is None} == later.keys() - active_before
    assert {did for did, (_, new) in moved.items() if new is None} == active_before - later.keys()
