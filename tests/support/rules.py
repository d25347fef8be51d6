"""Row-by-row reference implementation of the licence check."""

from tests.support.formats import is_valid_birth_date, nric_ok

TDVL = "Taxi Driver's Vocational Licence (TDVL)"
PDVL = "Private Hire Car Driver's Vocational Licence (PDVL)"
BDVL = "Bus Driver's Vocational Licence (BDVL)"
RANKED_STATUSES = [
    "Revoked",
    "Suspended",
    "Cancelled",
    "Application Lapsed",
    "Approved to Attend Course",
    "Pending Licence Issuance",
    "Application Withdrawn",
    "Expired",
]
INVALID_IDENTITY_REMARK = "Invalid NRIC or DOB"
MISMATCHED_EXPIRY_REMARK = "Mismatched expiry"
UNREADABLE_TABLE_REMARK = "Unable to read table information"
NOT_ELIGIBLE_REMARK = "No valid record of corresponding license"
LICENSED_REMARKS = (None, MISMATCHED_EXPIRY_REMARK)
FAILED_OUTCOMES = ("error", "bad_list")
OUTCOME_REMARKS = {
    "error": "Error",
    "no_container": "Error",
    "loading": "Error",
    "no_record": "No record found",
    "no_licences": "No VL record found",
    "no_table": UNREADABLE_TABLE_REMARK,
}


def is_valid(row):
    return nric_ok(row["nric"]) and is_valid_birth_date(row["birth"])


def standard_types(row):
    if row["type"] == "TAXI":
        return {TDVL}
    if row["type"] in ("PRIVATE_HIRE", "HOURLY_RENTAL"):
        return {BDVL} if row["car_type"] == 3001 else {TDVL, PDVL}
    return None


def get_top_ranked_status(licences, ranking):
    statuses = {licence.licence_status for licence in licences}
    return next(
        (status for status in ranking if status in statuses), "Unknown status found"
    )


def get_standing(answer, licence_type):
    licences = [
        licence for licence in answer.licences if licence.licence_type == licence_type
    ]
    return (
        get_top_ranked_status(licences, ["Valid", *RANKED_STATUSES])
        if licences
        else "Absent"
    )


def compute_verdict(
    row,
    answer,
    *,
    types=standard_types,
    ranking=RANKED_STATUSES,
    ignored=("", "N.A."),
    validate=True,
    reconcile=True
):
    """Return the row's ``remarks`` and ``expiry``, along with the ``valid`` licences they are derived from."""
    outcome, licences, missing_headings = answer or ("error", (), ())
    eligible_licences = [
        licence for licence in licences if licence.licence_type in (types(row) or ())
    ]
    valid_licences = [
        licence for licence in eligible_licences if licence.licence_status == "Valid"
    ]
    failure_checks = [
        (validate and not is_valid(row), INVALID_IDENTITY_REMARK),
        (outcome in OUTCOME_REMARKS, OUTCOME_REMARKS.get(outcome)),
        (types(row) is None, "Invalid driver type"),
        (outcome == "bad_list", "Error"),
        ("VL Type" in missing_headings, UNREADABLE_TABLE_REMARK),
        (not eligible_licences, NOT_ELIGIBLE_REMARK),
        ("Status" in missing_headings, UNREADABLE_TABLE_REMARK),
        (not valid_licences, get_top_ranked_status(eligible_licences, ranking)),
        ("Expiry Date" in missing_headings, UNREADABLE_TABLE_REMARK),
    ]
    for failed, remarks in failure_checks:
        if failed:
            return {"remarks": remarks, "expiry": None, "valid": []}
    expiry = max(
        {licence.expiry for licence in valid_licences} - {None, *ignored}, default=None
    )
    is_mismatched = reconcile and (expiry is None or expiry != row["vl_expiry_date"])
    return {
        "remarks": MISMATCHED_EXPIRY_REMARK if is_mismatched else None,
        "expiry": expiry,
        "valid": valid_licences,
    }
