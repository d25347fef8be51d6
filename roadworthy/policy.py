"""Business rules and result remarks for the licence check."""

from dataclasses import dataclass, replace
from enum import StrEnum

# Licence types and statuses, exactly as the registry returns them. Statuses are listed in order of
# reporting precedence for a person with no valid licence.
TAXI_LICENCE = "Taxi Driver's Vocational Licence (TDVL)"
PRIVATE_HIRE_LICENCE = "Private Hire Car Driver's Vocational Licence (PDVL)"
BUS_LICENCE = "Bus Driver's Vocational Licence (BDVL)"
VALID = "Valid"
RANKED_STATUSES = (
    "Revoked",
    "Suspended",
    "Cancelled",
    "Application Lapsed",
    "Approved to Attend Course",
    "Pending Licence Issuance",
    "Application Withdrawn",
    "Expired",
)
ADVERSE_STATUSES = ("Revoked", "Suspended", "Cancelled")
DISQUALIFYING_STATUSES = ("Revoked", "Suspended")

# The roster's car type for buses, and the registry's test identity, used as a placeholder for unknown NRICs.
BUS_CAR_TYPE = 3001
PLACEHOLDER_NRIC = "S0000000A"


class Remark(StrEnum):
    """The reason a roster row failed the check. Ranked statuses are also used as remarks; passing rows have none."""

    INVALID_IDENTITY = "Invalid NRIC or DOB"
    MISSING_NRIC = "Missing NRIC"
    MISSING_BIRTH = "Missing birth date"
    ERROR = "Error"
    NO_RECORD = "No record found"
    NO_LICENCES = "No VL record found"
    UNREADABLE_TABLE = "Unable to read table information"
    INVALID_DRIVER_TYPE = "Invalid driver type"
    NO_ELIGIBLE_LICENCE = "No valid record of corresponding license"
    UNKNOWN_STATUS = "Unknown status found"
    MISMATCHED_EXPIRY = "Mismatched expiry"
    PAST_EXPIRY = "Past expiry"
    NOT_VERIFIED = "Not verified"


@dataclass(frozen=True)
class EligibilityRule:
    """The licence types that qualify a driver type. A rule with no car type is the default for that driver type."""

    driver_type: str
    licence_types: tuple[str, ...]
    car_type: int | None = None


@dataclass(frozen=True)
class Policy:
    """The eligibility rules and options that configure a licence check."""

    rules: tuple[EligibilityRule, ...]
    ranked_statuses: tuple[str, ...] = RANKED_STATUSES
    ignored_expiries: tuple[str, ...] = ("", "N.A.")
    validates_identity: bool = True
    reconciles_expiry: bool = True

    @property
    def licence_types(self) -> tuple[str, ...]:
        return tuple(
            dict.fromkeys(
                licence_type
                for rule in self.rules
                for licence_type in rule.licence_types
            )
        )


STANDARD_POLICY = Policy(
    rules=(
        EligibilityRule("TAXI", (TAXI_LICENCE,)),
        EligibilityRule("PRIVATE_HIRE", (TAXI_LICENCE, PRIVATE_HIRE_LICENCE)),
        EligibilityRule("PRIVATE_HIRE", (BUS_LICENCE,), BUS_CAR_TYPE),
        EligibilityRule("HOURLY_RENTAL", (TAXI_LICENCE, PRIVATE_HIRE_LICENCE)),
        EligibilityRule("HOURLY_RENTAL", (BUS_LICENCE,), BUS_CAR_TYPE),
    )
)

# Checks only whether a driver is licensed, ignoring the expiry date on the roster.
UNRECONCILED_POLICY = replace(STANDARD_POLICY, reconciles_expiry=False)

# The web portal supports fewer statuses, and any value in its expiry column is treated as an expiry.
PORTAL_POLICY = replace(
    STANDARD_POLICY, ranked_statuses=RANKED_STATUSES[:5], ignored_expiries=()
)

# The trial run reports the registry's results for rows as is, without identity validation or expiry reconciliation.
TRIAL_POLICY = replace(
    UNRECONCILED_POLICY, ranked_statuses=RANKED_STATUSES[:5], validates_identity=False
)
