"""Tests for incremental updates of fully built marts and the size of the updaters' state."""

import pytest

from edumart import schemas
from edumart.jobs.core import append_views, load_star_schema
from edumart.jobs.mart_updates import (
    CompletionUpdater,
    InactiveUsersUpdater,
    PopularityUpdater,
)
from edumart.jobs.marts import (
    COURSE_COMPLETION,
    LESSON_POPULARITY,
    STANDARD_MARTS,
    Mart,
    create_marts,
    outdated_rows,
    refresh,
)
from edumart.jobs.tallies import ViewAggregateStore
from edumart.storage.table import MAX_CHANGE_SETS, MAX_FOLDERS
from edumart.storage.versions import Load
from edumart.storage.warehouse import Warehouse
from tests.samples import at
from tests.support import (
    CrashingLayer,
    assert_rows_equal,
    create_df,
    restart_until_done,
)


def update(mart, core, marts, views, load):
    users, courses, lessons, enrollments = map(
        core.read, ("dim_user", "dim_course", "dim_lesson", "fact_enrollments")
    )
    if mart == LESSON_POPULARITY:
        PopularityUpdater(marts, lessons, courses).apply(views, load)
    elif mart == COURSE_COMPLETION:
        CompletionUpdater(marts, users, courses, lessons, enrollments).apply(
            views, load
        )
    else:
        InactiveUsersUpdater(marts, users, lessons).apply(
            enrollments.limit(0), views, load
        )


@pytest.mark.parametrize("mart", STANDARD_MARTS, ids=lambda mart: mart.name)
def test_incremental_updates_match_full_refresh(
    side_by_side, spark, awkward, tmp_path, mart
):
    def check(mart):
        warehouse = Warehouse.at(spark, str(tmp_path / mart.name))
        core, marts = warehouse.core, warehouse.mart
        crashing_layer = CrashingLayer(spark, marts.folder.path)
        load_star_schema(awkward, core)
        create_marts(core, marts, [mart])
        # Part 1 is applied by a full refresh, so the updater must skip it, both immediately and on replay.
        for part, full_refresh in [
            (0, False),
            (1, True),
            (2, False),
            (3, False),
            (1, False),
        ]:
            views, load = awkward.read("lesson_views_next").filter(
                f"pmod(hash(*), 4) = {part}"
            ), Load(f"part {part}")
            append_views(core, views, load)
            if full_refresh:
                refresh(core, marts)
            restart_until_done(
                lambda: update(
                    mart, core, crashing_layer if part == 0 else marts, views, load
                )
            )
            assert_rows_equal(outdated_rows(core, marts, mart.name), [])

    side_by_side(check)


def test_unsupported_incremental_update_leaves_mart_unchanged(small, warehouse):
    core = warehouse.core
    marts = warehouse.mart
    views = small.read("lesson_views")
    load_star_schema(small, core)
    unpadded_mart = Mart(
        LESSON_POPULARITY.name, "lesson_id", "lesson_popularity_unpadded"
    )
    create_marts(core, marts, [unpadded_mart, COURSE_COMPLETION])
    with pytest.raises(ValueError, match="standard plan"):
        update(LESSON_POPULARITY, core, marts, views, Load("next"))
    load_star_schema(small, core, replace=True)
    with pytest.raises(ValueError, match="has been rewritten"):
        update(COURSE_COMPLETION, core, marts, views, Load("next"))
    assert [marts.table(name).version().number for name in marts.names()] == [1, 1]


def test_aggregate_store_compacts_state_and_keeps_only_first_visits(spark, layer):
    store = ViewAggregateStore(layer, "totals", schemas.columns(lesson_id=schemas.ID))
    for batch in range(30):
        views = [(user, 7, at("2025-01-01")) for user in range(batch + 1)]
        store.add(create_df(spark, views, schemas.LESSON_VIEWS), Load("stream", batch))
        assert len(store.visits.version().folders) <= MAX_FOLDERS
        assert len(store.totals.version().change_sets) <= MAX_CHANGE_SETS
    assert store.visits.read().count() == 30
    assert_rows_equal(store.totals.read(), [(7, 465, 30)])
