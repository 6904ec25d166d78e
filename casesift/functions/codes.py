"""Business rules for coded case report fields, shared by batch and streaming jobs."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, when

from casesift import vocabulary


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def is_usable_id(report_id: Column) -> Column:
    """Check whether a report ID is neither null nor the unknown-ID placeholder."""
    return report_id.isNotNull() & (report_id != vocabulary.UNKNOWN_ID)


def has_valid_demographics(sex: Column, age: Column) -> Column:
    """Check whether sex is non-null and age is in range. NaN sorts above every number, so it also fails."""
    return (
        sex.isNotNull()
        & age.isNotNull()
        & age.between(vocabulary.MIN_AGE, vocabulary.MAX_AGE)
    )


def drug_role(characterization: Column) -> Column:
    """Map characterization '1' to the suspect role and any other value, including null, to concomitant."""
    return when(characterization == "1", vocabulary.SUSPECT_ROLE).otherwise(
        vocabulary.OTHER_ROLE
    )


def is_suspect(role: Column) -> Column:
    """Check whether a stored drug role is primary suspect."""
    return role == vocabulary.SUSPECT_ROLE


def is_severe(outcome_code: Column) -> Column:
    """Check whether an outcome code classifies its report as severe."""
    return outcome_code.isin(*vocabulary.SEVERE_CODES)


def flagged_outcomes() -> Column:
    """Return an outcome code for each seriousness flag set to '1' in a nested report, regardless of `serious`."""
    codes = [
        when(col(flag) == "1", code) for flag, code in vocabulary.OUTCOME_CODES.items()
    ]
    return array_compact(array(*codes))


def has_severe_flag() -> Column:
    """Check whether a nested report has any severe outcome flag set."""
    flags = [
        flag
        for flag, code in vocabulary.OUTCOME_CODES.items()
        if code in vocabulary.SEVERE_CODES
    ]
    return reduce(or_, [col(flag).eqNullSafe("1") for flag in flags])


def encode_sex(sex: Column) -> Column:
    """Encode sex as 1 for male, 0 for female and -1 otherwise."""
    encoded = when(sex.isin(*vocabulary.MALE_CODES), 1).when(
        sex.isin(*vocabulary.FEMALE_CODES), 0
    )
    return encoded.otherwise(vocabulary.UNKNOWN_VALUE).cast("tinyint")


def is_valid_score(score: Column) -> Column:
    """Check whether a risk score is in [0, 1]."""
    return score.between(0.0, 1.0)


def is_alert(score: Column, threshold: float = vocabulary.ALERT_THRESHOLD) -> Column:
    """Check whether a score is strictly above the threshold for predicting a severe outcome."""
    return score > threshold


def age_band(age: Column) -> Column:
    """Bucket an age into the child, adult or elderly band."""
    return when(age < 18, "0-17").when(age < 65, "18-64").otherwise("65+")


def polypharmacy_band(num_drugs: Column) -> Column:
    """Bucket a drug count into the standard polypharmacy bands."""
    return (
        when(num_drugs < 2, "0-1")
        .when(num_drugs < 5, "2-4")
        .when(num_drugs < 10, "5-9")
        .otherwise("10+")
    )
