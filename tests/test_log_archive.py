"""An archive keeps every message once, whatever the broker deletes or a run leaves out."""

from datetime import datetime, timedelta

import pytest
from meterline.sources import log_archive

START = datetime(2016, 4, 1, 5)
HOUR = timedelta(hours=1)
LOG = "topic string, partition_id int, msg_offset long, publish_time timestamp_ntz, msg_key binary, msg_value binary"


def log_of(spark, messages):
    """A log from (offset, minutes after the start); odd offsets have no value."""
    rows = [("trips", 0, offset, START + timedelta(minutes=minutes), None, None if offset % 2 else b"\xff{")
            for offset, minutes in messages]
    return spark.createDataFrame(rows, LOG)


def archived(spark, archive):
    return sorted((r.msg_offset, r.run_hour.hour, r.msg_value) for r in log_archive.read_archive(spark, archive).collect())


def test_deleted_messages_stay_and_repeats_add_nothing(spark, scratch):
    archive = f"{scratch}/archive"
    assert archived(spark, archive) == []
    log_archive.archive_run(log_of(spark, [(1, 0), (2, 59), (2, 59)]), archive, START)
    late = [(2, 59), (3, 30), (4, 60), (5, 61)]  # the first is deleted, the second message arrived late
    log_archive.archive_run(log_of(spark, late), archive, START + HOUR)
    want = [(1, 5, None), (2, 5, b"\xff{"), (3, 6, None), (4, 6, b"\xff{"), (5, 6, None)]
    assert archived(spark, archive) == want
    for hour in (START, START + HOUR):  # repeated when most messages are gone
        log_archive.archive_run(log_of(spark, late[1:]), archive, hour)
    assert archived(spark, archive) == want


def test_a_run_that_stopped_after_some_files_is_made_whole(spark, scratch):
    log = log_of(spark, [(n, n) for n in range(20)])
    log_archive.archive_run(log.where("msg_offset % 3 = 0"), scratch, START)  # what a stopped run leaves
    log_archive.archive_run(log, scratch, START)
    assert [offset for offset, _, _ in archived(spark, scratch)] == list(range(20))
