"""Single-row test data builders with overridable defaults. All identities and responses are synthetic."""

import json
from datetime import UTC, date, datetime

from tests.support.rules import TDVL

PERSON = {"nric": "S0000001A", "birth": "01-02-1980"}
EXPIRY = "15-06-2027"


def account(**fields):
    """Build a taxi driver row that, by default, passes the licence check against ``make_response_body()``."""
    defaults = {
        "driver_id": 1,
        "driver_name": "Test Person",
        "type": "TAXI",
        "car_type": 1001,
        "phone": None,
    }
    return {
        **defaults,
        **PERSON,
        "vl_expiry_date": EXPIRY,
        "joined_on": date(2020, 1, 1),
        **fields,
    }


def make_response_body(status="Valid", expiry=EXPIRY, licence_type=TDVL):
    licence = {"type": licence_type, "status": status, "expiryDate": expiry}
    return json.dumps(
        {"status": {"statusCode": 1}, "vlInfos": [licence]}, separators=(",", ":")
    )


def response(
    response_id=1,
    fetched_at=datetime(2026, 6, 1, tzinfo=UTC),
    body=make_response_body(),
    **fields
):
    lookup = {
        "response_id": response_id,
        "fetched_at": fetched_at,
        "stored_at": fetched_at,
        "body": body,
    }
    return {**PERSON, **lookup, "http_status": 200, "latency_ms": 100, **fields}
