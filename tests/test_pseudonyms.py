"""Pseudonyms keep joins intact and give nothing away."""

from __future__ import annotations

import hashlib
import hmac
import os

from peerlens.functions.pseudonyms import with_pseudonyms
from peerlens.plans import transfer
from peerlens.sources.tables import read_table
from tests.conftest import data_dir


def test_pseudonyms_are_keyed_hashes(spark):
    names = ["ann", "Ann", "ann ", "żółć", "", None]
    for secret in ("made-up secret", "x" * 100):
        got = with_pseudonyms(spark.createDataFrame([(n, n) for n in names], "name string, kept string"), ["name"], secret)
        want = {n: None if n is None else hmac.new(secret.encode(), n.encode(), hashlib.sha256).hexdigest() for n in names}
        assert {row["kept"]: row["name"] for row in got.collect()} == want


def test_joins_still_work_and_a_secret_repeats_its_pseudonyms(spark, scratch_dir):
    base = data_dir("odd")
    first, second, other = (os.path.join(scratch_dir, name) for name in ("first", "second", "other"))
    for folder, secret in ((first, "made-up secret"), (second, "made-up secret"), (other, None)):
        transfer.publish_pseudonymous_dataset(spark, base, folder, secret)

    def reviewed(folder):
        checks, peers = read_table(spark, folder, "checks"), read_table(spark, folder, "peers")
        return checks.join(peers, checks["peer"] == peers["nickname"]).count()

    assert reviewed(base) == reviewed(first) == reviewed(other) > 0
    names = [{row[0] for row in read_table(spark, folder, "peers").select("nickname").collect()} for folder in (base, first, second, other)]
    assert names[1] == names[2] and not names[0] & names[1] and not names[1] & names[3]
    assert {row[0].day for row in read_table(spark, first, "peers").dropna().select("birthday").collect()} == {1}
