"""Type-2 history: replaying extracts equals applying them one by one; re-applying changes nothing."""

import datetime as dt

from sluice.plans.history import apply_snapshot, replay_history

D = [dt.date(2024, m, 1) for m in range(1, 6)]
# Catalogue extracts invented for the test: a target revision, a NULL category, a service that
# disappears and returns, a renamed service, and one row exported twice.
EXTRACTS = [
    (D[0], 10, "Bins", "Env", 24), (D[0], 11, "Roads", "Infra", 72), (D[0], 12, "Lamps", None, 48),
    (D[1], 10, "Bins", "Env", 12), (D[1], 11, "Roads", "Infra", 72), (D[1], 12, "Lamps", None, 48),
    (D[1], 12, "Lamps", None, 48),
    (D[2], 10, "Bins", "Env", 12), (D[2], 12, "Lamps", "Infra", 48),
    (D[3], 10, "Bins", "Env", 12), (D[3], 11, "Roads", "Infra", 72), (D[3], 12, "Street lamps", "Infra", 48),
    (D[4], 10, "Bins", "Env", 12), (D[4], 11, "Roads", "Infra", 72), (D[4], 12, "Street lamps", "Infra", 48),
]
SCHEMA = "extract_date date, service_id bigint, service_name string, category string, target_resolution_hours int"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replay_matches_incremental_application(spark):
    extracts = spark.createDataFrame(EXTRACTS, SCHEMA)
    replayed = rows(replay_history(extracts))
    history = None
    for d in D:
        history = apply_snapshot(history, extracts.filter(extracts.extract_date == d), d)
        history = spark.createDataFrame(history.collect(), history.schema)
    assert replayed == rows(history)
    assert (11, "Roads", "Infra", 72, D[0], D[2]) in replayed
    assert (11, "Roads", "Infra", 72, D[3], None) in replayed
    assert (10, "Bins", "Env", 24, D[0], D[1]) in replayed
    assert (12, "Lamps", None, 48, D[0], D[2]) in replayed


def test_reapplying_an_extract_changes_nothing(spark):
    extracts = spark.createDataFrame(EXTRACTS, SCHEMA)
    history = replay_history(extracts)
    again = apply_snapshot(history, extracts.filter(extracts.extract_date == D[4]), D[4])
    assert rows(again) == rows(history)
