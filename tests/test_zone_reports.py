"""Zone mart hand case: weeks that straddle months, registrations, shared message ids."""

import datetime as dt

from geomarts.operators import zones as zone_ops
from geomarts.operators.locate import locate_events

from helpers import CENTRES, event, events_frame, zone_catalog

D = dt.date
T = dt.datetime


def test_zone_mart_hand_case(spark):
    catalog = zone_catalog(spark)
    syd, mel = CENTRES["Sydney"], CENTRES["Melbourne"]
    rows = [
        event("message", when=T(2022, 4, 30, 9), pos=syd, message_from=1, message_id=100),
        event("message", when=T(2022, 5, 1, 9), pos=syd, message_from=2, message_id=101),
        event("reaction", when=T(2022, 5, 1, 10), pos=syd, message_id=100, reaction_from="3"),
        event("subscription", when=T(2022, 5, 2, 9), pos=syd, user="4", channel=1),
        event("subscription", when=T(2022, 5, 2, 9, 5), pos=syd, user="5", channel=1),
        event("message", when=T(2022, 5, 2, 9), pos=mel, message_from=3, message_id=102),
    ]
    located = locate_events(events_frame(spark, rows), catalog)
    got = {(r.month, r.week, r.zone_id): tuple(r)[3:] for r in zone_ops.zone_mart(located).collect()}
    assert got == {
        (D(2022, 4, 1), D(2022, 4, 25), 1): (2, 1, 0, 2, 1, 0, 0, 1),
        (D(2022, 5, 1), D(2022, 4, 25), 1): (2, 1, 0, 2, 1, 1, 2, 1),
        (D(2022, 5, 1), D(2022, 5, 2), 1): (0, 0, 2, 0, 1, 1, 2, 1),
        (D(2022, 5, 1), D(2022, 5, 2), 2): (1, 0, 0, 1, 1, 0, 0, 1),
    }


def test_registration_tie_breaks(spark):
    """Same staging day: the timed row wins over the untimed one, then the lower zone."""
    catalog = zone_catalog(spark)
    syd, per = CENTRES["Sydney"], CENTRES["Perth"]
    rows = [
        event("message", when=None, pos=syd, date=D(2022, 5, 1), message_from=1, message_id=1),
        event("message", when=T(2022, 5, 1, 12), pos=per, date=D(2022, 5, 1), message_from=1, message_id=2),
        event("message", when=T(2022, 5, 1, 12), pos=per, date=D(2022, 5, 1), message_from=2, message_id=3),
        event("message", when=T(2022, 5, 1, 12), pos=syd, date=D(2022, 5, 1), message_from=2, message_id=4),
        event("message", when=T(2022, 4, 1, 12), pos=per, date=D(2022, 4, 30), message_from=3, message_id=5),
        event("message", when=T(2022, 3, 1, 12), pos=syd, date=D(2022, 5, 2), message_from=3, message_id=6),
    ]
    regs = {r.user_id: (r.zone_id, r.date) for r in zone_ops.user_registrations(locate_events(events_frame(spark, rows), catalog)).collect()}
    assert regs == {1: (4, D(2022, 5, 1)), 2: (1, D(2022, 5, 1)), 3: (4, D(2022, 4, 30))}
