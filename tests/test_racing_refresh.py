"""The store that is refreshed from delivered folders."""

import os

import pytest

from tablework.jobs.racing import RACE_RESULT_COLUMNS, STANDINGS_COLUMNS
from tablework.plans.racing.ingest import RacingStore, ingest_feed, read_processed
from tablework.plans.racing.presentation import CALCULATED_COLUMNS, load_race_results, load_standings, read_presentation
from tablework.sources.feeds import FEED_ORDER, FeedSource
from tests.oracle import rows_of
from tests.test_racing_loads import _result, _write_drop

STAMPS = {"ingestion_date", "created_date", "updated_date"}
BUILT = {"race_results": RACE_RESULT_COLUMNS, "driver_standings": STANDINGS_COLUMNS, "calculated_race_results": CALCULATED_COLUMNS}


def tables(spark, store):
    found = {name: read_processed(spark, store, name) for name in FEED_ORDER}
    found |= {name: read_presentation(spark, store, name, columns) for name, columns in BUILT.items()}
    return {name: rows_of(df, [c for c in df.columns if c not in STAMPS]) for name, df in found.items()}


def test_a_correction_changes_standings_without_reading_the_season(spark, scratch_dir):
    # made-up deliveries: the second corrects one driver's points and moves the win of a race
    root = f"{scratch_dir}/deliveries"
    source, store = FeedSource(root, layout="drops"), RacingStore(f"{scratch_dir}/wh")
    _write_drop(f"{root}/2021-03-28", [_result(1, 10, 7, 1, 25.0), _result(2, 11, 7, 2, 18.5), _result(3, 10, 8, 2, 18.0)])
    _write_drop(f"{root}/2021-04-18", [_result(1, 10, 7, 3, 15.0)])
    for drop in ("2021-03-28", "2021-04-18"):
        for feed in ("circuits", "races", "constructors", "drivers", "results"):
            ingest_feed(spark, source, store, feed, drop)
        for _ in range(2):  # a drop loaded twice counts once
            load_race_results(spark, store, drop)
        results = store.presentation("race_results")
        os.rename(results, f"{results}-hidden")
        load_standings(spark, store, "driver_standings", drop)
        os.rename(f"{results}-hidden", results)
        found = [tuple(r) for r in read_presentation(spark, store, "driver_standings", STANDINGS_COLUMNS).orderBy("rank").collect()]
        points, wins = {"2021-03-28": (43.5, 1), "2021-04-18": (33.5, 0)}[drop]
        assert found == [(2021, "Ana Lima", "Y", points, wins, 1), (2021, None, "Y", 18.0, 0, 2)]
