"""Brute-force, in-memory reference implementations that compute the expected output of each job."""

import hmac
import re
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from functools import cache
from hashlib import sha256
from itertools import accumulate, batched, groupby, pairwise
from math import ceil
from operator import itemgetter

from tests.support import fernet, formats
from tests.support.formats import Answer, is_valid_birth_date, nric_ok, try_parse_date
from tests.support.rules import (
    BDVL,
    FAILED_OUTCOMES,
    INVALID_IDENTITY_REMARK,
    LICENSED_REMARKS,
    MISMATCHED_EXPIRY_REMARK,
    NOT_ELIGIBLE_REMARK,
    OUTCOME_REMARKS,
    PDVL,
    RANKED_STATUSES,
    TDVL,
    UNREADABLE_TABLE_REMARK,
    get_top_ranked_status,
    is_valid,
    standard_types,
    get_standing,
    compute_verdict,
)
from tests.support.tables import ROSTER_COLUMNS, read_rows

RUN_DATE = date(2026, 6, 30)
MONTHS = [date(2026, month, 1) for month in range(1, 8)]
CHECKED_COLUMNS = ["nric", "birth", "type", "car_type", "vl_expiry_date"]
NO_RESPONSE = {"response_id": None, "fetched_at": None, "body": None, "answer": None}
HOUR = timedelta(hours=1)

# Dummy secret, used only in tests.
PSEUDONYM_SECRET = "invented pseudonym key"

get_identity = itemgetter("nric", "birth")


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return dict(groups)


def values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def get_distinct_identities(rows):
    return {get_identity(row) for row in rows if None not in get_identity(row)}


def get_fetch_month(row):
    return row["fetched_at"].date().replace(day=1)


def normalise_nric(nric):
    return nric and re.sub(
        "[a-z]", lambda match: match[0].upper(), re.sub(r"[ \t\r\n-]", "", nric)
    )


def differs_by_one_typo(a, b):
    if len(a) != len(b):
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
    diffs = [i for i in range(len(a)) if a[i] != b[i]]
    return (
        len(diffs) == 1
        or len(diffs) == 2
        and diffs[1] == diffs[0] + 1
        and (a[diffs[0]], a[diffs[1]]) == (b[diffs[1]], b[diffs[0]])
    )


def build_manifest(files):
    return [
        {
            "file_path": path,
            "file_bytes": len(content),
            "file_sha256": sha256(content).hexdigest(),
        }
        | {
            "is_shard": path.split("/")[-1].startswith("licence_check")
            and path.endswith(".csv")
        }
        for path, content in files.items()
    ]


class ReferenceTables:
    """Input tables and intermediate results shared by several jobs."""

    def __init__(self, data_dir):
        self.data_dir = data_dir

    @cache
    def table(self, name):
        return read_rows(f"{self.data_dir}/{name}.parquet")

    def _events(self, table_name, time_column, key_column):
        return sorted(
            {row[key_column]: row for row in self.table(table_name)}.values(),
            key=itemgetter(time_column, key_column),
        )

    @cache
    def responses(self):
        rows = self._events("registry_responses", "fetched_at", "response_id")
        return [
            row
            | {
                "answer": (answer := formats.read_body(row["body"])),
                "outcome": answer.outcome,
            }
            for row in rows
        ]

    @cache
    def pages(self):
        rows = self._events("portal_pages", "fetched_at", "capture_id")
        return [
            row
            | {
                "answer": (answer := formats.read_html(row["html"])),
                "outcome": answer.outcome,
            }
            for row in rows
        ]

    def changes(self):
        return self._events("roster_changes", "changed_at", "change_id")

    @cache
    def timelines(self, source="responses", outcome=None):
        rows = getattr(self, source)()
        return group_rows(
            (
                row
                for row in rows
                if None not in get_identity(row) and outcome in (None, row["outcome"])
            ),
            get_identity,
        )

    def history(self, row):
        return self.timelines().get(get_identity(row), [])

    def latest(self, row, predicate=lambda response: True):
        return next(filter(predicate, reversed(self.history(row))), NO_RESPONSE)

    def check(self, row, **options):
        return row | compute_verdict(row, self.latest(row)["answer"], **options)

    def accounts(self, changes=()):
        rows = sorted(self.table("drivers"), key=itemgetter("row_id"))
        accounts = {
            row["driver_id"]: row | {"change_id": None}
            for row in rows
            if row["driver_id"] is not None
        }
        for change in changes:
            accounts[change["driver_id"]] = change
            if change["change_kind"] == "delete":
                del accounts[change["driver_id"]]
        return accounts

    @cache
    def uploads(self):
        files = self._events("roster_files", "uploaded_at", "file_id")
        return [
            file
            | {
                "rows": formats.parse_named_records(
                    file["csv_text"], ROSTER_COLUMNS, typed=True
                )
            }
            for file in files
        ]

    def accepted_uploads(self):
        return group_rows(
            (file for file in self.uploads() if file["rows"] is not None), "channel"
        ).values()

    @cache
    def archive(self):
        files = []
        for file in self.table("sealed_files"):
            segments = file["file_path"].split("/")
            content = fernet.open_token(file["token"])
            shard_suffix = segments[-1].removesuffix(".csv").rpartition("_")[2]
            parsed_fields = {
                "run_name": segments[0],
                "is_roster": segments[-1] == "drivers.csv",
                "is_shard": segments[-1].startswith("licence_check")
                and segments[-1].endswith(".csv"),
                "number": (
                    int(shard_suffix)
                    if shard_suffix.isascii() and shard_suffix.isdigit()
                    else None
                ),
                "content": content,
                "rows": formats.parse_named_records(
                    content, [*ROSTER_COLUMNS, "expiry", "source", "remarks"]
                ),
            }
            files.append(file | parsed_fields)
        return files

    @cache
    def links(self):
        rows = [row for row in self.table("drivers") if row["driver_id"] is not None]
        by_nric = group_rows(
            (
                row
                for row in rows
                if nric_ok(row["nric"]) and row["nric"] != "S0000000A"
            ),
            "nric",
        )
        by_phone = group_rows((row for row in rows if row["phone"]), "phone")
        adjacency = {row["driver_id"]: set() for row in rows}
        for linked_rows in (*by_nric.values(), *by_phone.values()):
            for row in linked_rows:
                adjacency[row["driver_id"]].update(values(linked_rows, "driver_id"))
        return adjacency

    def hops_from(self, source_id):
        hops, queue = {source_id: 0}, [source_id]
        for node in queue:
            for neighbour in self.links()[node] - hops.keys():
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
        return hops


class ReferenceJobs(ReferenceTables):
    """Expected output rows, with one method per job. Rows may include columns that the job does not return."""

    def validate_roster(self):
        for row in self.table("drivers"):
            flags = {
                "nric_valid": nric_ok(row["nric"]),
                "birth_valid": is_valid_birth_date(row["birth"]),
            }
            yield row | flags | {
                "remarks": None if is_valid(row) else INVALID_IDENTITY_REMARK
            }

    def flag_missing_fields(self):
        for row in self.table("drivers"):
            labels = [
                label
                for value, label in zip(
                    get_identity(row), ("Missing NRIC", "Missing birth date")
                )
                if value is None
            ]
            yield row | {"remarks": next(iter(labels), None)}

    def lookup_requests(self):
        for row in filter(is_valid, self.table("drivers")):
            yield row | {
                "date_of_birth": row["birth"],
                "identification_number": row["nric"],
                "identification_type": 1,
            }

    def assign_shards(self):
        rows = sorted(self.table("drivers"), key=itemgetter("row_id"))
        return [
            row | {"row_position": i, "shard": i // (len(rows) // 40 + 1)}
            for i, row in enumerate(rows)
        ]

    def extract_roster(self):
        for row in self.assign_shards():
            yield {
                name: None if value in formats.NULL_MARKERS else value
                for name, value in row.items()
            }

    def snapshot_roster(self):
        return [
            row | {"copy_kind": kind}
            for row in self.extract_roster()
            for kind in ("plain", "sealed")
        ]

    def parameterized_extract(self):
        extracts = [
            ("taxi", "TAXI", 2000),
            ("new_hire", "PRIVATE_HIRE", 2026),
            ("quoted", "TAXI' OR '1'='1", 2000),
        ]
        for name, driver_type, start_year in extracts:
            for row in self.table("drivers"):
                if row["type"] == driver_type and date(start_year, 1, 1) <= (
                    row["joined_on"] or date.min
                ) < date(2026, 7, 1):
                    yield row | {"extract_name": name}

    def roster_field_profile(self):
        def to_pattern(text):
            return text and re.sub(
                "[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text))
            )

        for name in ("nric", "birth", "vl_expiry_date"):
            for pattern, rows in group_rows(
                self.table("drivers"), lambda row: to_pattern(row[name])
            ).items():
                yield {
                    "field_name": name,
                    "shape": pattern,
                    "roster_rows": len(rows),
                    "distinct_values": len(set(values(rows, name))),
                    "share": len(rows) / len(self.table("drivers")),
                    "first_row_id": min(values(rows, "row_id")),
                }

    @cache
    def compliance_check(self):
        return [self.check(row) for row in self.assign_shards()]

    def compliance_check_shard(self):
        return [
            row | {"month_label": "Jun"}
            for row in self.compliance_check()
            if row["shard"] == 7
        ]

    def resumable_check(self):
        return [row | {"attempt": 1} for row in self.compliance_check()]

    def compliance_check_html(self):
        for row in self.assign_shards():
            page = self.timelines("pages").get(get_identity(row), [NO_RESPONSE])[-1]
            result = compute_verdict(
                row, page["answer"], ranking=RANKED_STATUSES[:5], ignored=()
            )
            yield row | result | {"source": "LTA", "fetched_at": page["fetched_at"]}

    def compliance_check_sample(self):
        for row in self.assign_shards()[:50]:
            result = self.check(
                row, ranking=RANKED_STATUSES[:5], validate=False, reconcile=False
            )
            yield result | {"remark": result["remarks"]}

    def compliance_check_sealed(self):
        for file in filter(itemgetter("is_roster"), self.archive()):
            for record in (
                formats.parse_named_records(file["content"], ROSTER_COLUMNS, typed=True)
                or ()
            ):
                yield file | self.check(record)

    def compliance_check_indexed(self):
        return self.compliance_check()

    def roster_lines(self):
        rows = sorted(self.table("drivers"), key=itemgetter("row_id"))
        return [
            f"{formats.csv_line(fields)}\n".encode()
            for fields in [ROSTER_COLUMNS, *map(itemgetter(*ROSTER_COLUMNS), rows)]
        ]

    def large_sealed_roster(self):
        lines = self.roster_lines()
        *offsets, size = accumulate(map(len, lines))
        token_fields = {"token_length": ceil((57 + (size // 16 + 1) * 16) / 3) * 4}
        records = formats.parse_named_records(
            b"".join(lines), ROSTER_COLUMNS, typed=True
        )
        return [
            self.check(record) | token_fields | {"byte_offset": offset}
            for record, offset in zip(records, offsets)
        ]

    def run_error_counts(self):
        def get_error_cause(row):
            if not is_valid(row):
                return "invalid_birth" if nric_ok(row["nric"]) else "invalid_nric"
            if row["remarks"] != "Error":
                return "none"
            if (response := self.latest(row)) is NO_RESPONSE:
                return "no_response"
            return (
                formats.get_body_error_reason(response["body"])
                if response["outcome"] == "error"
                else "bad_list"
            )

        by_cause = group_rows(self.compliance_check(), get_error_cause)
        error_causes = [
            "no_response",
            "no_body",
            "not_json",
            "not_object",
            "bad_status",
            "bad_list",
        ]
        for cause in ["invalid_nric", "invalid_birth", "none", *error_causes]:
            row_ids = values(by_cause.get(cause, []), "row_id")
            yield {
                "run_date": RUN_DATE,
                "cause": cause,
                "roster_rows": len(row_ids),
                "first_row_id": min(row_ids, default=None),
            }

    def repair_archived_runs(self):
        record_key = itemgetter("driver_id", "nric", "birth")

        def read_valid_shard(shard_file, shard_records):
            content = shard_file["content"] or fernet.open_token(
                shard_file["token"], fernet.KEYS["old"]
            )
            header, _ = formats.read_csv(content) or ([], [])
            rows = formats.parse_named_records(
                content, [*ROSTER_COLUMNS, "expiry", "remarks"]
            )
            is_intact = {"expiry", "remarks"} <= set(header) and list(
                map(record_key, rows)
            ) == list(map(record_key, shard_records))
            return (
                [row | {"source_path": shard_file["file_path"]} for row in rows]
                if is_intact
                else None
            )

        for run, files in group_rows(self.archive(), "run_name").items():
            content = next(
                (
                    file["content"]
                    for file in files
                    if file["file_path"] == f"{run}/drivers.csv"
                ),
                None,
            )
            roster = (
                formats.parse_named_records(content, ROSTER_COLUMNS, typed=True) or []
            )
            newest_first = sorted(
                files, key=itemgetter("modified_at", "file_path"), reverse=True
            )
            for shard, shard_records in enumerate(
                batched(roster, len(roster) // 40 + 1)
            ):
                shard_files = (
                    file
                    for file in newest_first
                    if file["is_shard"] and file["number"] == shard
                )
                archived_rows = next(
                    filter(
                        None,
                        (
                            read_valid_shard(shard_file, shard_records)
                            for shard_file in shard_files
                        ),
                    ),
                    None,
                )
                for record, row in zip(
                    shard_records,
                    archived_rows
                    or (
                        self.check(record) | {"source_path": None}
                        for record in shard_records
                    ),
                ):
                    yield row | {
                        "run_name": run,
                        "shard": shard,
                        "record_no": record["record_no"],
                    }

    def monthly_run(self):
        return [
            self.check(row) | {"report_date": "2026_06_30"}
            for row in self.extract_roster()
        ]

    def registry_lookup_join(self):
        return [
            row | self.latest(row) | {"responses": len(self.history(row))}
            for row in self.table("drivers")
        ]

    def classify_response(self):
        return [
            row | {"remark": OUTCOME_REMARKS.get(row["outcome"])}
            for row in self.responses()
        ]

    def classify_page(self):
        return [
            row | {"remark": OUTCOME_REMARKS.get(row["outcome"])}
            for row in self.pages()
        ]

    @staticmethod
    def _licences(rows):
        for row in rows:
            for licence_no, licence in enumerate(row["answer"].licences, 1):
                yield row | licence._asdict() | {"licence_no": licence_no}

    def json_licence_extract(self):
        return self._licences(self.responses())

    def html_licence_extract(self):
        return self._licences(self.pages())

    def licence_source_diff(self):
        api = self.timelines("responses", "ok")
        portal = self.timelines("pages", "ok")
        for identity in api.keys() & portal.keys():
            api_counts, portal_counts = (
                Counter(
                    licence._make(text or None for text in licence)
                    for licence in source[identity][-1]["answer"].licences
                )
                for source in (api, portal)
            )
            for licence in (api_counts - portal_counts) + (portal_counts - api_counts):
                yield api[identity][0] | licence._asdict() | {
                    "api_count": api_counts[licence],
                    "portal_count": portal_counts[licence],
                }

    def refetch_queue(self):
        for rows in group_rows(
            filter(is_valid, self.table("drivers")), get_identity
        ).values():
            failures = 0
            last_fetched_at = self.latest(rows[0])["fetched_at"]
            for response in self.history(rows[0]):
                failures = failures + 1 if response["outcome"] in FAILED_OUTCOMES else 0
            if (
                last_fetched_at is None
                or failures
                or last_fetched_at.date() < date(2026, 6, 1)
            ):
                yield rows[0] | {
                    "reason": (
                        "never"
                        if last_fetched_at is None
                        else "failed" if failures else "stale"
                    ),
                    "roster_rows": len(rows),
                    "last_fetched_at": last_fetched_at,
                    "failures_in_a_row": failures,
                }

    def compact_response_log(self):
        roster_identities = get_distinct_identities(self.table("drivers"))
        for identity, responses in self.timelines().items():
            if identity in roster_identities or responses[-1][
                "fetched_at"
            ].date() >= date(2026, 4, 1):
                yield responses[-1] | {"kept_as": "latest"}
                successes = [
                    response
                    for response in responses
                    if response["outcome"] not in FAILED_OUTCOMES
                ]
                if successes and successes[-1] is not responses[-1]:
                    yield successes[-1] | {"kept_as": "last_good"}

    def eligible_licences(self):
        valid_rows = filter(is_valid, self.table("drivers"))
        rows = self._licences(
            row | {"answer": self.latest(row)["answer"] or Answer("error")}
            for row in valid_rows
        )
        return [
            row for row in rows if row["licence_type"] in (standard_types(row) or ())
        ]

    def drivers_with_valid_licence(self):
        return {
            row["row_id"]: row
            for row in self.eligible_licences()
            if row["licence_status"] == "Valid"
        }.values()

    def drivers_without_eligible_licence(self):
        for row in self.compliance_check():
            if row["remarks"] == NOT_ELIGIBLE_REMARK:
                held_types = {
                    licence.licence_type
                    for licence in self.latest(row)["answer"].licences
                }
                yield row | {"held_types": sorted(held_types - {None})}

    def licence_verdict(self):
        for responses in self.timelines().values():
            for service, driver_type, car_type in [
                ("taxi", "TAXI", None),
                ("car", "PRIVATE_HIRE", None),
                ("bus", "PRIVATE_HIRE", 3001),
            ]:
                row = responses[-1] | {
                    "service": service,
                    "type": driver_type,
                    "car_type": car_type,
                }
                yield self.check(row, validate=False, reconcile=False)

    def compliance_summary(self):
        for grain, rolled_up_columns in [
            ("all", ["type", "car_type"]),
            ("type", ["car_type"]),
            ("type_car", []),
        ]:
            rows = [
                row | dict.fromkeys(rolled_up_columns)
                for row in self.compliance_check()
            ]
            for group in group_rows(rows, itemgetter("type", "car_type")).values():
                for remarks, verdict_rows in group_rows(group, "remarks").items():
                    yield verdict_rows[0] | {
                        "grain": grain,
                        "verdict": remarks or "Passed",
                        "roster_rows": len(verdict_rows),
                        "accounts": len(set(values(verdict_rows, "driver_id"))),
                        "share": len(verdict_rows) / len(group),
                    }

    def policy_check(self):
        for policy, rules in group_rows(
            self.table("eligibility_rules"), "policy_name"
        ).items():

            def get_eligible_types(row):
                by_car_type = group_rows(
                    (rule for rule in rules if rule["driver_type"] == row["type"]),
                    "car_type",
                )
                return (
                    values(
                        by_car_type.get(row["car_type"], by_car_type.get(None, [])),
                        "licence_type",
                    )
                    if by_car_type
                    else None
                )

            ranks = [
                rank
                for rank in self.table("status_ranks")
                if rank["policy_name"] == policy
            ]
            ranking = values(
                sorted(ranks, key=itemgetter("status_rank", "licence_status")),
                "licence_status",
            )
            for row in self.compliance_check():
                result = self.check(row, types=get_eligible_types, ranking=ranking)
                differs = (result["remarks"], result["expiry"]) != (
                    row["remarks"],
                    row["expiry"],
                )
                yield result | {"policy_name": policy, "differs": differs}

    def profile_disagreements(self):
        for api, html in zip(self.compliance_check(), self.compliance_check_html()):
            if (api["remarks"], api["expiry"]) != (html["remarks"], html["expiry"]):
                remarks = [api["remarks"], html["remarks"]]
                kind = ["reason_only", "licensed_on_one_side", "expiry_only"][
                    sum(text in LICENSED_REMARKS for text in remarks)
                ]
                yield {
                    "row_id": api["row_id"],
                    "api_remarks": api["remarks"],
                    "api_expiry": api["expiry"],
                    "html_remarks": html["remarks"],
                    "html_expiry": html["expiry"],
                    "disagreement": (
                        "lookup_failed"
                        if {"Error", UNREADABLE_TABLE_REMARK} & set(remarks)
                        else kind
                    ),
                }

    def compliance_check_fallback(self):
        for api, html in zip(self.compliance_check(), self.compliance_check_html()):
            last_success = self.latest(
                api, lambda response: response["outcome"] not in FAILED_OUTCOMES
            )
            if not is_valid(api):
                yield api | {"evidence": "none", "evidence_at": None}
            elif api["remarks"] != "Error":
                yield api | {
                    "evidence": "api",
                    "evidence_at": self.latest(api)["fetched_at"],
                }
            elif html["remarks"] not in ("Error", UNREADABLE_TABLE_REMARK):
                yield html | {"evidence": "portal", "evidence_at": html["fetched_at"]}
            else:
                evidence = {
                    "evidence": "earlier_api" if last_success["answer"] else "none",
                    "evidence_at": last_success["fetched_at"],
                }
                yield api | compute_verdict(api, last_success["answer"]) | evidence

    def hidden_adverse_licences(self):
        adverse_by_identity = group_rows(
            (
                row
                for row in self.json_licence_extract()
                if row["licence_status"] in RANKED_STATUSES[:3]
            ),
            get_identity,
        )
        for row in self.compliance_check():
            if row["remarks"] in LICENSED_REMARKS and (
                adverse_rows := adverse_by_identity.get(get_identity(row))
            ):
                yield row | {
                    "worst_status": min(
                        values(adverse_rows, "licence_status"),
                        key=RANKED_STATUSES.index,
                    ),
                    "adverse_responses": len(set(values(adverse_rows, "response_id"))),
                    "first_seen_at": adverse_rows[0]["fetched_at"],
                    "last_seen_at": adverse_rows[-1]["fetched_at"],
                    "still_listed": get_top_ranked_status(
                        self.latest(row)["answer"].licences, RANKED_STATUSES
                    )
                    in RANKED_STATUSES[:3],
                }

    def _dated(self):
        for row in self.compliance_check():
            expiry_dates = filter(
                None, (try_parse_date(licence.expiry) for licence in row["valid"])
            )
            yield row | {
                "roster_expiry": try_parse_date(row["vl_expiry_date"]),
                "registry_expiry": max(expiry_dates, default=None),
            }

    def compliance_check_calendar(self):
        for row in self._dated():
            registry_expiry = row["registry_expiry"]
            if row["remarks"] in LICENSED_REMARKS:
                row["remarks"] = (
                    None
                    if registry_expiry and registry_expiry == row["roster_expiry"]
                    else MISMATCHED_EXPIRY_REMARK
                )
            yield (
                row | {"remarks": "Past expiry"}
                if registry_expiry and registry_expiry < RUN_DATE
                else row
            )

    def expiry_mismatch_causes(self):
        for row in self._dated():
            roster_expiry = row["roster_expiry"]
            registry_expiry = row["registry_expiry"]
            days_apart = (
                (registry_expiry - roster_expiry).days
                if roster_expiry and registry_expiry
                else None
            )
            if days_apart is None:
                cause = (
                    "roster_has_no_date" if registry_expiry else "registry_has_no_date"
                )
            elif days_apart:
                cause = "roster_behind" if days_apart > 0 else "roster_ahead"
            else:
                cause = (
                    "format_only"
                    if try_parse_date(row["expiry"]) == registry_expiry
                    else "text_order"
                )
            if row["remarks"] == MISMATCHED_EXPIRY_REMARK:
                yield row | {"cause": cause, "days_apart": days_apart}

    def renewal_watchlist(self):
        rows_with_expiry = (
            row
            for row in self._dated()
            if row["driver_id"] is not None and row["registry_expiry"]
        )
        for rows in group_rows(rows_with_expiry, "driver_id").values():
            row = min(rows, key=itemgetter("registry_expiry", "row_id"))
            if (days_left := (row["registry_expiry"] - RUN_DATE).days) <= 90:
                bucket = min(limit for limit in (30, 60, 90) if days_left <= limit)
                yield row | {
                    "days_left": days_left,
                    "urgency": "overdue" if days_left < 0 else f"within_{bucket}",
                }

    def expiry_writeback(self):
        for row in self.compliance_check():
            corrected = (
                row["remarks"] == MISMATCHED_EXPIRY_REMARK and row["expiry"] is not None
            )
            yield row | {
                "vl_expiry_date": row["expiry" if corrected else "vl_expiry_date"],
                "previous_expiry_date": row["vl_expiry_date"],
                "corrected": corrected,
            }

    def csv_scan_typed(self):
        return [
            file | record for file in self.uploads() for record in file["rows"] or ()
        ]

    def csv_scan_inferred(self):
        type_checks = {
            "empty": lambda text: False,
            "integer": formats.is_integer,
            "float": re.compile(
                r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII
            ).fullmatch,
            "boolean": lambda text: text.lower() in ("true", "false"),
            "string": lambda text: True,
        }
        for file in self.uploads():
            header, rows = formats.read_csv(file["csv_text"]) or ([], [])
            for i, name in enumerate(header):
                non_null_values = values(rows, i)
                yield file | {
                    "column_no": i + 1,
                    "column_name": name,
                    "inferred_type": next(
                        type_name
                        for type_name, matches in type_checks.items()
                        if all(map(matches, non_null_values))
                    ),
                    "records": len(rows),
                    "null_fields": len(rows) - len(non_null_values),
                }

    def latest_snapshot_scan(self):
        latest_files = [
            files[-1] for files in group_rows(self.uploads(), "channel").values()
        ]
        return [file | record for file in latest_files for record in file["rows"] or ()]

    def csv_load_inferred(self):
        converters = {}
        for name, columns in group_rows(
            self.csv_scan_inferred(), "column_name"
        ).items():
            loaded_columns = [
                occurrences[0]
                for occurrences in group_rows(columns, "file_id").values()
            ]
            types = set(values(loaded_columns, "inferred_type")) - {"empty"}
            converters[name] = (
                int
                if types == {"integer"}
                else float if types <= {"integer", "float"} else str
            )
            if types == {"boolean"}:
                converters[name] = lambda text: text.lower() == "true"
        for file in self.uploads():
            header, _ = formats.read_csv(file["csv_text"]) or ([], [])
            for record in formats.parse_named_records(file["csv_text"], header) or ():
                typed_record = {
                    name: record[name] and converters[name](record[name])
                    for name in header
                }
                yield file | {"record_no": record["record_no"], "record": typed_record}

    def uploads_union_report(self):
        files = sorted(self.table("roster_files"), key=itemgetter("file_id"))
        tables = [
            table for file in files if (table := formats.read_csv(file["csv_text"]))
        ]
        columns = list(dict.fromkeys(name for header, _ in tables for name in header))
        records = [
            dict(zip(header[::-1], row[::-1]))
            for header, rows in tables
            for row in rows
        ]
        lines = (
            [columns, *(map(record.get, columns) for record in records)]
            if tables
            else []
        )
        return [
            {"line_no": line_no, "csv_line": formats.csv_line(line)}
            for line_no, line in enumerate(lines)
        ]

    def depot_check(self):
        roster_by_id = group_rows(self.table("drivers"), "driver_id")
        for record in self.latest_snapshot_scan():
            id_match = re.fullmatch(
                r" *([+-]?[0-9]+)(\.0*)? *", record["driver_id"] or ""
            )
            rows = roster_by_id.get(int(id_match[1]), []) if id_match else []
            matches_roster = any(
                all(row[name] == record[name] for name in CHECKED_COLUMNS)
                for row in rows
            )
            yield self.check(record) | {
                "on_roster": (
                    "same" if matches_roster else "differs" if rows else "unknown"
                )
            }

    def roster_snapshot_diff(self):
        for old_file, new_file in (
            pair for files in self.accepted_uploads() for pair in pairwise(files)
        ):
            old, new = (
                {row["driver_id"]: row for row in file["rows"]}
                for file in (old_file, new_file)
            )
            for driver_id in (old.keys() | new.keys()) - {None}:
                row = new_file | {
                    "driver_id": driver_id,
                    "previous_file_id": old_file["file_id"],
                    "changed_fields": None,
                }
                if driver_id not in old or driver_id not in new:
                    yield row | {
                        "difference": "added" if driver_id in new else "removed"
                    }
                elif changed_fields := [
                    name
                    for name in CHECKED_COLUMNS
                    if old[driver_id][name] != new[driver_id][name]
                ]:
                    yield row | {
                        "difference": "changed",
                        "changed_fields": ",".join(changed_fields),
                    }

    def decrypt_files(self):
        for file in self.archive():
            if file["content"] is None:
                outcome = (
                    "rejected" if fernet.is_well_formed(file["token"]) else "malformed"
                )
                yield file | {
                    "outcome": outcome,
                    "sealed_at": None,
                    "plain_bytes": None,
                    "plain_sha256": None,
                }
            else:
                yield file | {
                    "outcome": "ok",
                    "sealed_at": datetime.fromtimestamp(
                        fernet.get_token_timestamp(file["token"]), UTC
                    ),
                    "plain_bytes": len(file["content"]),
                    "plain_sha256": sha256(file["content"]).hexdigest(),
                }

    def collate_report(self):
        shards = filter(itemgetter("is_shard"), self.archive())
        return [
            file | record | {"report_date": "2026_06_30"}
            for file in shards
            for record in file["rows"] or ()
        ]

    def collate_report_file(self):
        return self.collate_report()

    def archive_reconciliation(self):
        record_key = itemgetter("driver_id", "nric", "birth")
        for run, files in group_rows(self.archive(), "run_name").items():
            readable_files = [file for file in files if file["rows"] is not None]
            shard_files = [file for file in readable_files if file["is_shard"]]
            roster_counts = Counter(
                record_key(row)
                for file in readable_files
                if file["is_roster"]
                for row in file["rows"]
            )
            shard_counts = Counter(
                record_key(row) for file in shard_files for row in file["rows"]
            )
            yield {
                "run_name": run,
                "shard_files": len(shard_files),
                "missing_shards": sorted(
                    set(range(40)) - set(values(shard_files, "number"))
                ),
                "roster_records": roster_counts.total(),
                "shard_records": shard_counts.total(),
                "lost_records": (roster_counts - shard_counts).total(),
                "extra_records": (shard_counts - roster_counts).total(),
            }

    def archive_flag_history(self):
        for nric, records in group_rows(self.collate_report(), "nric").items():
            flagged = [
                record for record in records if record["remarks"] not in (None, "Error")
            ]
            if nric is not None and flagged:
                last_flagged = max(
                    flagged, key=itemgetter("modified_at", "file_path", "record_no")
                )
                yield {
                    "nric": nric,
                    "runs_checked": len(set(values(records, "run_name"))),
                    "runs_flagged": len(set(values(flagged, "run_name"))),
                    "last_remarks": last_flagged["remarks"],
                    "last_run": last_flagged["run_name"],
                }

    @cache
    def monthly_verdict_backfill(self):
        rows = []
        for month, next_month in pairwise(MONTHS):
            latest_responses = {
                get_identity(row): row
                for row in self.responses()
                if row["fetched_at"].date() < next_month
            }
            for row in self.table("drivers"):
                if (row["joined_on"] or date.min) < next_month:
                    response = (
                        latest_responses.get(get_identity(row), NO_RESPONSE)
                        if is_valid(row)
                        else NO_RESPONSE
                    )
                    result = compute_verdict(row, response["answer"], reconcile=False)
                    rows.append(
                        response
                        | row
                        | result
                        | {
                            "check_month": month,
                            "verdict": result["remarks"] or "Licensed",
                        }
                    )
        return rows

    def _moves(self):
        by_row = group_rows(self.monthly_verdict_backfill(), "row_id").values()
        return [
            (new["check_month"], old["verdict"], new["verdict"])
            for rows in by_row
            for old, new in pairwise(rows)
        ]

    def verdict_transitions(self):
        from_counts = Counter(transition[:2] for transition in self._moves())
        for transition, count in Counter(self._moves()).items():
            key_fields = dict(
                zip(("check_month", "from_verdict", "to_verdict"), transition)
            )
            yield key_fields | {
                "roster_rows": count,
                "share": count / from_counts[transition[:2]],
            }

    def noncompliance_streaks(self):
        checked_rows = (
            row
            for row in self.monthly_verdict_backfill()
            if row["verdict"] not in ("Error", INVALID_IDENTITY_REMARK)
        )
        for rows in group_rows(checked_rows, "row_id").values():
            streaks = [
                list(streak)
                for _, streak in groupby(rows, lambda row: row["verdict"] == "Licensed")
            ]
            for streak, next_streak in pairwise([*streaks, [{"check_month": None}]]):
                if streak[0]["verdict"] != "Licensed":
                    yield streak[0] | {
                        "first_month": streak[0]["check_month"],
                        "last_month": streak[-1]["check_month"],
                        "failed_months": len(streak),
                        "first_verdict": streak[0]["verdict"],
                        "last_verdict": streak[-1]["verdict"],
                        "recovered_month": next_streak[0]["check_month"],
                    }

    def compliance_forecast(self):
        rows = self.monthly_verdict_backfill()
        transition_counts = Counter(transition[1:] for transition in self._moves())
        from_counts = Counter(transition[1] for transition in self._moves())
        verdicts = set(values(rows, "verdict"))
        expected = Counter(
            row["verdict"] for row in rows if row["check_month"] == date(2026, 6, 1)
        )
        for months_ahead in range(13):
            yield from (
                {
                    "months_ahead": months_ahead,
                    "verdict": verdict,
                    "expected_rows": float(expected[verdict]),
                }
                for verdict in verdicts
            )
            expected = {
                new: sum(
                    expected[old]
                    * (
                        transition_counts[old, new] / from_counts[old]
                        if from_counts[old]
                        else old == new
                    )
                    for old in verdicts
                )
                for new in verdicts
            }

    def _licence_timelines(self):
        for responses in self.timelines("responses", "ok").values():
            for licence_type in {
                licence.licence_type
                for row in responses
                for licence in row["answer"].licences
            } - {None}:
                rows = [row | {"licence_type": licence_type} for row in responses]
                yield [
                    row | {"standing": get_standing(row["answer"], licence_type)}
                    for row in rows
                ]

    def licence_status_history(self):
        for timeline in self._licence_timelines():
            periods = [
                list(period) for _, period in groupby(timeline, itemgetter("standing"))
            ]
            periods = periods[1:] if timeline[0]["standing"] == "Absent" else periods
            for period, next_period in pairwise([*periods, [NO_RESPONSE]]):
                yield period[0] | {
                    "first_response_id": period[0]["response_id"],
                    "valid_from": period[0]["fetched_at"],
                    "valid_to": next_period[0]["fetched_at"],
                    "responses": len(period),
                }

    def licence_renewals(self):
        for timeline in self._licence_timelines():
            max_expiry = None
            for row in timeline:
                valid_licences = [
                    licence
                    for licence in row["answer"].licences
                    if licence[:2] == (row["licence_type"], "Valid")
                ]
                if expiry := max(
                    filter(
                        None,
                        (try_parse_date(licence.expiry) for licence in valid_licences),
                    ),
                    default=None,
                ):
                    if max_expiry and expiry > max_expiry:
                        days_ahead = (max_expiry - row["fetched_at"].date()).days
                        yield row | {
                            "old_expiry": max_expiry,
                            "new_expiry": expiry,
                            "days_ahead": days_ahead,
                        }
                    max_expiry = max(expiry, max_expiry or expiry)

    def roster_upsert(self):
        return [
            row | {"last_change_id": row["change_id"]}
            for row in self.accounts(self.changes()).values()
        ]

    def roster_history(self):
        def get_state(event):
            return (
                None
                if event.get("change_kind") == "delete"
                else [event[name] for name in ROSTER_COLUMNS]
            )

        initial_rows = [row | {"changed_at": None} for row in self.accounts().values()]
        for events in group_rows(
            [*initial_rows, *self.changes()], "driver_id"
        ).values():
            state_changes = [next(group) for _, group in groupby(events, get_state)]
            periods = [
                pair
                for pair in pairwise([*state_changes, {"changed_at": None}])
                if get_state(pair[0])
            ]
            for version_no, (event, next_event) in enumerate(periods, 1):
                yield event | {
                    "version_no": version_no,
                    "valid_from": event["changed_at"],
                    "valid_to": next_event["changed_at"],
                }

    def account_verdict_timeline(self):
        start = datetime(2026, 6, 1, tzinfo=UTC)
        end = datetime(2026, 7, 1, tzinfo=UTC)

        def get_state_as_of(versions, ts):
            for version in versions:
                if (version["valid_from"] or ts) <= ts < (version["valid_to"] or end):
                    last_success = self.latest(
                        version,
                        lambda row: row["fetched_at"] <= ts
                        and row["outcome"] not in FAILED_OUTCOMES,
                    )
                    remarks = (
                        compute_verdict(version, last_success["answer"])["remarks"]
                        or "Passed"
                    )
                    return (
                        "Placeholder" if version["nric"] == "S0000000A" else remarks
                    ), version["valid_from"]
            return None, None

        for driver_id, versions in group_rows(
            self.roster_history(), "driver_id"
        ).items():
            event_times = values(versions, "valid_from") + values(versions, "valid_to")
            event_times += [
                row["fetched_at"]
                for identity in get_distinct_identities(versions)
                for row in self.timelines().get(identity, ())
            ]
            states = [
                (ts, *get_state_as_of(versions, ts))
                for ts in sorted(
                    {start, *(ts for ts in event_times if start < ts < end)}
                )
            ]
            transitions = [
                (None, None, None),
                *(next(group) for _, group in groupby(states, itemgetter(1))),
                (end, None, None),
            ]
            for (_, prev_verdict, _), (ts, verdict, valid_from), (next_ts, _, _) in zip(
                transitions, transitions[1:], transitions[2:]
            ):
                cause = (
                    "opening"
                    if ts == start
                    else (
                        "joined"
                        if not prev_verdict
                        else "edit" if valid_from == ts else "lookup"
                    )
                )
                if verdict:
                    yield {
                        "driver_id": driver_id,
                        "started_at": ts,
                        "ended_at": next_ts,
                        "verdict": verdict,
                        "cause": cause,
                    }

    def passthrough_run(self):
        for file in self.uploads():
            header, _ = formats.read_csv(file["csv_text"]) or ([], [])
            if file["rows"] is not None and {"nric", "birth", "vl_expiry_date"} <= set(
                header
            ):
                extra_columns = sorted(
                    set(header) - {*ROSTER_COLUMNS, "expiry", "remarks"}
                )
                for record, fields in zip(
                    file["rows"], formats.read_csv(file["csv_text"])[1]
                ):
                    answer = self.latest(record)["answer"] if "type" in header else None
                    yield file | record | compute_verdict(record, answer) | {
                        "missing_columns": sorted(set(ROSTER_COLUMNS) - set(header)),
                        "extra_columns": extra_columns,
                        "extra_values": [
                            fields[header.index(name)] for name in extra_columns
                        ],
                    }

    def pseudonymised_report(self):
        def pseudonymise(text):
            return hmac.digest(PSEUDONYM_SECRET.encode(), text.encode(), "sha256").hex()

        quasi_identifiers = ["type", "car_type", "birth_year", "joined_year"]
        remaining = [
            row
            | {
                "row_key": pseudonymise(str(row["row_id"])),
                "person_key": (
                    pseudonymise(row["nric"]) if nric_ok(row["nric"]) else None
                ),
                "verdict": row["remarks"] or "Passed",
                "birth_year": (
                    int(row["birth"][-4:])
                    if is_valid_birth_date(row["birth"])
                    else None
                ),
                "joined_year": row["joined_on"] and row["joined_on"].year,
            }
            for row in self.compliance_check()
        ]
        for num_shown in range(4, -1, -1):
            groups = group_rows(
                remaining,
                lambda row: tuple(row[name] for name in quasi_identifiers[:num_shown]),
            ).values()
            remaining = []
            for rows in groups:
                if num_shown and len(set(values(rows, "person_key"))) < 5:
                    remaining += rows
                else:
                    yield from (
                        row
                        | dict.fromkeys(quasi_identifiers[num_shown:])
                        | {"traits_shown": num_shown}
                        for row in rows
                    )

    def erased_archive(self):
        """Yield each file's outcome after erasing closed accounts, plus its ``key`` and new ``content`` if readable."""
        last_change_kinds = {
            change["driver_id"]: change["change_kind"] for change in self.changes()
        }
        closed_ids = {
            str(driver_id)
            for driver_id, kind in last_change_kinds.items()
            if kind == "delete"
        }
        for file in self.table("sealed_files"):
            decrypt_attempts = (
                (key, fernet.open_token(file["token"], key))
                for key in fernet.KEYS.values()
            )
            key, content = next(
                (pair for pair in decrypt_attempts if pair[1] is not None), (None, None)
            )
            if formats.read_csv(content, spans := []) is None:
                null_fields = dict.fromkeys(
                    ["erased_records", "kept_records", "plain_sha256"]
                )
                yield file | null_fields | {"outcome": "unchecked"}
                continue
            records, chars = formats.parse_named_records(content, ["driver_id"]), list(
                content.decode()
            )
            erased_spans = [
                spans[record["record_no"]]
                for record in records
                if record["driver_id"] in closed_ids
            ]
            for span in erased_spans:
                del chars[slice(*span)]
            yield file | {
                "outcome": "rewritten" if erased_spans else "clean",
                "erased_records": len(erased_spans),
                "kept_records": len(records) - len(erased_spans),
                "plain_sha256": sha256("".join(chars).encode()).hexdigest(),
                "key": key,
                "content": "".join(chars).encode(),
            }

    def audit_after_losing_a_shard(self):
        """Yield the expected audit rows for a 31 May run that is missing shard 7 and a complete 30 June run."""
        current_rows = self.monthly_run()
        may_rows = [
            row
            | compute_verdict(
                row,
                self.latest(
                    row, lambda response: response["fetched_at"].date() < MONTHS[5]
                )["answer"],
            )
            for row in current_rows
            if row["shard"] != 7
        ]
        runs = {"2026_05_31": may_rows, "2026_06_30": current_rows}
        flagged_rows_by_run = (
            [row for row in rows if row["remarks"] not in (None, "Error")]
            for rows in runs.values()
        )
        flagged_nrics_by_run = [
            set(values(rows, "nric")) for rows in flagged_rows_by_run
        ]
        for report_date, rows in runs.items():
            stored_results = {
                row["row_id"]: (row["expiry"], row["remarks"]) for row in rows
            }
            for row in current_rows:
                stored = stored_results.get(row["row_id"])
                current = (row["expiry"], row["remarks"])
                yield row | dict(
                    zip(("stored_expiry", "stored_remarks"), stored or (None, None))
                ) | {
                    "report_date": report_date,
                    "finding": (
                        "lost"
                        if not stored
                        else "confirmed" if stored == current else "outdated"
                    ),
                    "runs_flagged": sum(
                        row["nric"] in nrics for nrics in flagged_nrics_by_run
                    ),
                }

    def incremental_recheck(self):
        def is_before_cutoff(row):
            return row["stored_at"].date() < date(2026, 6, 15)

        initial_load = self.accounts(filter(is_before_cutoff, self.changes()))
        for driver_id, row in self.accounts(self.changes()).items():
            current = self.check(row)
            initial_row = initial_load.get(driver_id)
            previous = (
                compute_verdict(
                    initial_row, self.latest(initial_row, is_before_cutoff)["answer"]
                )
                if initial_row
                else {"expiry": None, "remarks": None}
            )
            is_unchanged = (current["expiry"], current["remarks"]) == (
                previous["expiry"],
                previous["remarks"],
            )
            yield current | {
                "previous_expiry": previous["expiry"],
                "previous_remarks": previous["remarks"],
                "effect": (
                    "inserted"
                    if not initial_row
                    else "kept" if is_unchanged else "updated"
                ),
            }

    def duplicate_identities(self):
        accounts = (
            row for row in self.compliance_check() if row["driver_id"] is not None
        )
        for nric, rows in group_rows(
            accounts, lambda row: normalise_nric(row["nric"])
        ).items():
            if nric_ok(nric) and len(driver_ids := set(values(rows, "driver_id"))) > 1:
                yield {
                    "clean_nric": nric,
                    "accounts": len(driver_ids),
                    "first_driver_id": min(driver_ids),
                    "roster_rows": len(rows),
                    "births": len(set(values(rows, "birth"))),
                    "licensed_accounts": len(
                        {
                            row["driver_id"]
                            for row in rows
                            if row["remarks"] in LICENSED_REMARKS
                        }
                    ),
                }

    def identity_repairs(self):
        for row in self.table("drivers"):
            if not is_valid(row):
                nric = next(
                    filter(nric_ok, (row["nric"], normalise_nric(row["nric"]))), None
                )
                parsed = try_parse_date(row["birth"])
                birth = (
                    row["birth"]
                    if is_valid_birth_date(row["birth"])
                    else parsed
                    and f"{parsed.day:02}-{parsed.month:02}-{parsed.year:04}"
                )
                in_registry = (nric, birth) in self.timelines("responses", "ok")
                repair = (
                    "confirmed"
                    if in_registry
                    else "unconfirmed" if nric and birth else "unrepairable"
                )
                yield row | {
                    "proposed_nric": nric,
                    "proposed_birth": birth,
                    "repair": repair,
                }

    def near_identity_matches(self):
        known_identities = self.timelines("responses", "ok")
        for row in self.table("drivers"):
            if (
                None not in get_identity(row)
                and get_identity(row) not in known_identities
            ):
                for nric, birth in known_identities:
                    if (
                        nric == row["nric"]
                        or birth == row["birth"]
                        and differs_by_one_typo(nric, row["nric"])
                    ):
                        differing_field = "birth" if nric == row["nric"] else "nric"
                        yield row | {
                            "candidate_nric": nric,
                            "candidate_birth": birth,
                            "differs_in": differing_field,
                        }

    def linked_accounts(self):
        for driver_id in self.links():
            component = self.hops_from(driver_id)
            yield {
                "driver_id": driver_id,
                "group_id": min(component),
                "group_size": len(component),
            }

    def barred_link_distance(self):
        barred_ids = {
            row["driver_id"]
            for row in self.compliance_check()
            if row["remarks"] in ("Revoked", "Suspended")
        }
        for driver_id in self.links():
            if reachable := [
                (hops, other_id)
                for other_id, hops in self.hops_from(driver_id).items()
                if other_id in barred_ids
            ]:
                yield dict(
                    zip(
                        ("driver_id", "hops", "nearest_barred_id"),
                        (driver_id, *min(reachable)),
                    )
                )

    def registry_outages(self):
        by_hour = group_rows(
            self.responses(),
            lambda row: row["fetched_at"].replace(minute=0, second=0, microsecond=0),
        )
        outage_hours = {
            hour
            for hour, rows in by_hour.items()
            if len(rows) >= 3 and values(rows, "outcome").count("error") > len(rows) / 2
        }
        last_success_at = {
            get_identity(row): row["fetched_at"]
            for row in self.responses()
            if row["outcome"] != "error"
        }
        for start in (hour for hour in outage_hours if hour - HOUR not in outage_hours):
            end, rows = start, []
            while end in outage_hours:
                rows, end = rows + by_hour[end], end + HOUR
            errors = [row for row in rows if row["outcome"] == "error"]
            last_error_at = {
                get_identity(row): row["fetched_at"]
                for row in errors
                if None not in get_identity(row)
            }
            yield {
                "started_at": start,
                "ended_at": end,
                "lookups": len(rows),
                "errors": len(errors),
                "identities_hit": len(last_error_at),
                "identities_unrecovered": sum(
                    last_success_at.get(identity, ts) <= ts
                    for identity, ts in last_error_at.items()
                ),
            }

    def payload_schema_drift(self):
        json_types = {
            dict: "object",
            list: "array",
            str: "string",
            int: "number",
            float: "number",
            bool: "boolean",
        }

        def walk(value, path):
            yield path, json_types.get(type(value), "null")
            if isinstance(value, dict):
                for name, member in value.items():
                    yield from walk(member, f"{path}.{name}")
            elif isinstance(value, list):
                for item in value:
                    yield from walk(item, f"{path}[]")

        fetch_times = defaultdict(list)
        for row in self.responses():
            members = (formats.parse_json_object(row["body"]) or {}).items()
            for path, json_type in {
                typed_path
                for name, value in members
                for typed_path in walk(value, name)
            }:
                fetch_times[get_fetch_month(row), path, json_type].append(
                    row["fetched_at"]
                )
        for key, times in fetch_times.items():
            key_fields = dict(zip(("fetch_month", "member_path", "json_type"), key))
            yield key_fields | {"responses": len(times), "first_seen_at": min(times)}

    def unknown_registry_values(self):
        validators = {
            "licence_type": lambda text: text in (TDVL, PDVL, BDVL),
            "licence_status": lambda text: text in ("Valid", *RANKED_STATUSES),
            "expiry": lambda text: text in (None, "", "N.A.")
            or is_valid_birth_date(text),
        }
        for origin, extract_licences in [
            ("api", self.json_licence_extract),
            ("portal", self.html_licence_extract),
        ]:
            for name, is_known in validators.items():
                for value, rows in group_rows(
                    (row for row in extract_licences() if not is_known(row[name])), name
                ).items():
                    yield {
                        "origin": origin,
                        "field_name": name,
                        "found_value": value,
                        "licences": len(rows),
                        "identities": len(get_distinct_identities(rows)),
                        "first_seen_at": rows[0]["fetched_at"],
                        "last_seen_at": rows[-1]["fetched_at"],
                    }

    def frequent_lookup_identities(self):
        counts = Counter(
            get_identity(row)
            for row in self.table("registry_responses")
            if None not in get_identity(row)
        )
        total = counts.total()
        for (nric, birth), count in counts.items():
            if count * 500 >= total:
                yield {
                    "nric": nric,
                    "birth": birth,
                    "log_rows": count,
                    "total_rows": total,
                }

    def audit_sample(self):
        for remarks, rows in group_rows(self.compliance_check(), "remarks").items():
            hashed_rows = [
                row
                | {
                    "ticket": sha256(
                        f"audit-2026-06:{row['row_id']}".encode()
                    ).hexdigest()
                }
                for row in rows
            ]
            sample = sorted(hashed_rows, key=itemgetter("ticket"))[
                : ceil(len(rows) / 20)
            ]
            yield from (
                row
                | {"verdict": remarks or "Passed", "weight": len(rows) / len(sample)}
                for row in sample
            )

    def stream_response_ingest(self):
        for row in self.responses():
            if row["outcome"] not in FAILED_OUTCOMES:
                yield row | {
                    "fetch_date": row["fetched_at"].date(),
                    "licences": len(row["answer"].licences),
                    "valid_licences": sum(
                        licence.licence_status == "Valid"
                        for licence in row["answer"].licences
                    ),
                    "late": row["stored_at"] - row["fetched_at"] > HOUR,
                }

    def stream_compliance_check(self):
        for row in self.compliance_check():
            response = self.latest(row) if is_valid(row) else NO_RESPONSE
            yield row | {
                "response_id": response["response_id"],
                "checked_at": response["fetched_at"],
            }

    def stream_licence_alerts(self):
        for timeline in self._licence_timelines():
            for prev_row, row in pairwise(timeline):
                if prev_row["standing"] == "Valid" != row["standing"]:
                    yield row | {
                        "last_valid_at": prev_row["fetched_at"],
                        "detected_at": row["fetched_at"],
                    }

    def stream_lookup_health(self):
        windows = defaultdict(list)
        for row in self.responses():
            slide_start = row["fetched_at"].replace(
                minute=row["fetched_at"].minute // 15 * 15, second=0, microsecond=0
            )
            for offset in range(4):
                windows[slide_start - offset * HOUR / 4].append(row)
        for start, rows in windows.items():
            outcomes = values(rows, "outcome")
            latencies = values(rows, "latency_ms")
            yield {
                "window_start": start,
                "lookups": len(rows),
                "errors": outcomes.count("error"),
                "no_records": outcomes.count("no_record"),
                "error_share": outcomes.count("error") / len(rows),
                "mean_latency_ms": (
                    sum(latencies) / len(latencies) if latencies else None
                ),
                "max_latency_ms": max(latencies, default=None),
            }

    def stream_retry_bursts(self):
        for responses in self.timelines().values():
            bursts = [responses[:1]]
            for prev_row, row in pairwise(responses):
                if row["fetched_at"] - prev_row["fetched_at"] > timedelta(minutes=10):
                    bursts.append([])
                bursts[-1].append(row)
            for burst in (burst for burst in bursts if len(burst) > 1):
                yield burst[0] | {
                    "started_at": burst[0]["fetched_at"],
                    "ended_at": burst[-1]["fetched_at"],
                    "lookups": len(burst),
                    "errors": values(burst, "outcome").count("error"),
                    "last_outcome": burst[-1]["outcome"],
                }

    def stream_change_verification(self):
        for change in (
            change for change in self.changes() if change["change_kind"] != "delete"
        ):
            candidates = (
                (row, row["fetched_at"] - change["changed_at"])
                for row in self.history(change)
            )
            matches = [
                (row, delay)
                for row, delay in candidates
                if row["outcome"] not in FAILED_OUTCOMES
                and 0 * HOUR <= delay <= 24 * HOUR
            ]
            if is_valid(change) and matches:
                response, delay = matches[0]
                yield response | change | compute_verdict(
                    change, response["answer"]
                ) | {"wait_seconds": delay // timedelta(seconds=1)}
            else:
                remarks = (
                    "Not verified" if is_valid(change) else INVALID_IDENTITY_REMARK
                )
                yield change | {
                    "response_id": None,
                    "wait_seconds": None,
                    "expiry": None,
                    "remarks": remarks,
                }

    def stream_shard_collation(self):
        for run, files in group_rows(
            filter(itemgetter("is_shard"), self.archive()), "run_name"
        ).items():
            readable_files = [file for file in files if file["rows"] is not None]
            by_shard = group_rows(
                (file for file in readable_files if file["number"] in range(40)),
                "number",
            )
            first_arrival_times = [
                min(values(shard_files, "modified_at"))
                for shard_files in by_shard.values()
            ]
            yield {
                "run_name": run,
                "good_files": len(readable_files),
                "bad_files": len(files) - len(readable_files),
                "records": sum(len(file["rows"]) for file in readable_files),
                "shards_done": len(by_shard),
                "completed_at": (
                    max(first_arrival_times) if len(by_shard) == 40 else None
                ),
            }

    def stream_roster_uploads(self):
        for files in self.accepted_uploads():
            records = (
                file | row
                for file in files
                for row in file["rows"]
                if row["driver_id"] is not None
            )
            for driver_records in group_rows(records, "driver_id").values():
                is_active = driver_records[-1]["file_id"] == files[-1]["file_id"]
                yield driver_records[-1] | {
                    "first_seen_at": driver_records[0]["uploaded_at"],
                    "active": is_active,
                }
