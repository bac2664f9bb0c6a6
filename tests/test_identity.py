"""Client linking and identity rules on client rows built by the tests (all values invented)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidydesk.operators import identity
from tidydesk.params import RunParams
from tidydesk.schemas import CLIENT_MASTER_SCHEMA

CLIENTS = [
    ("P2", "+233244000002", None),            # shares its phone with P1: the smaller profile wins
    ("P1", "+233244000002", "+233200000009 "),  # second phone kept untrimmed
    ("P3", "0244000003", None),               # local format: never matches
    ("P4", " +233244000004", "+233200000004"),  # padded first phone still matches once trimmed
    ("P4", "+233244000004", "+233200000001"),  # same profile twice: smallest second phone wins
    (None, "+233244000005", None),            # no profile: ignored
]


@pytest.fixture(scope="module")
def clients(spark):
    return spark.createDataFrame(CLIENTS, CLIENT_MASTER_SCHEMA)


@pytest.fixture(scope="module")
def staging(spark):
    numbers = ["+233244000002", "+233244000003", "+233244000004", "+233244000005", "+233200000009", None]
    return spark.createDataFrame([(n,) for n in numbers], "number string")


def test_profile_links(clients, staging):
    got = {r.number: (r.profileId, r.candidates) for r in identity.sync_profile_ids(staging, clients).collect()}
    assert got == {
        "+233244000002": ("P1", 2), "+233244000003": (None, 0), "+233244000004": ("P4", 1),
        "+233244000005": (None, 0), "+233200000009": ("P1", 1),
    }


def test_second_phone_copy(clients, staging):
    links = identity.sync_profile_ids(staging, clients)
    got = {r.profileId: r.number2 for r in identity.sync_number2(links, clients).collect()}
    assert got == {"P1": "+233200000009 ", "P4": "+233200000001"}


def test_keys_and_ids(spark, clients, staging):
    links = identity.phone_links(clients)
    resolved = identity.resolve_customer_ids(staging, links, RunParams()).collect()
    by_number = {r.number: r for r in resolved}
    assert by_number["+233244000002"].keyType == "profile"
    assert by_number["+233244000002"].customerId == by_number["+233200000009"].customerId
    assert by_number["+233244000003"].keyType == "phone"
    assert by_number[None].customerId is None
    assert len({r.customerId for r in resolved if r.customerId}) == 4


def test_ambiguous_phones_listed(spark, clients, staging):
    rows = identity.client_match_candidates(staging.withColumn("x", F.lit(1)), clients).collect()
    assert {(r.number, r.profileId, r.chosen) for r in rows} == {
        ("+233244000002", "P1", True), ("+233244000002", "P2", False),
    }


def test_client_quality(clients):
    q = identity.client_link_quality(clients).first().asDict()
    assert q == {"clientRows": 6, "exactRepeats": 0, "nullProfile": 1, "repeatedProfiles": 1, "sharedPhones": 1,
                 "localFormatPhones": 1, "paddedPhones": 1}
