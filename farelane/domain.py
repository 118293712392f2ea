"""Trip domain constants shared across jobs."""

from datetime import date

# Range of valid location IDs. Meters also send 264 and 265, which mean "unknown".
FIRST_LOCATION_ID = 1
LAST_LOCATION_ID = 263

# Accepted borough names.
BOROUGHS = (
    "Bronx",
    "Brooklyn",
    "EWR",
    "Manhattan",
    "Queens",
    "Staten Island",
    "Unknown",
)

# Payment method names mapped to the codes that meters send.
PAYMENT_CODES = {
    "Credit Card": 1,
    "Cash": 2,
    "No Charge": 3,
    "Dispute": 4,
    "Unknown": 5,
    "Voided Trip": 6,
}

# Start of the reporting period. Earlier pickups come from meters whose clock was reset.
REPORTING_START = date(2023, 1, 1)

# A duration over six hours indicates that the meter was left running.
MAX_TRIP_SECONDS = 21_600

# Estimates are trained only on typical trips: one minute to three hours, and up to 100 miles.
ORDINARY_TRIP_SECONDS = (60, 10_800)
ORDINARY_TRIP_MAX_MILES = 100
