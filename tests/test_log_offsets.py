"""Fixed offsets of a topic.  The offsets are made up."""

import json

from meterline.sources.message_log import offset_options


def test_both_ends_name_every_partition():
    options = offset_options("trips", {1: (40, 90), 0: (0, 0), 2: (7, 7)})
    assert json.loads(options["startingOffsets"]) == {"trips": {"0": 0, "1": 40, "2": 7}}
    assert json.loads(options["endingOffsets"]) == {"trips": {"0": 0, "1": 90, "2": 7}}
