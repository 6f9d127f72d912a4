import os

from starmart.__main__ import main
from starmart.sources.sinks import read_table
from tests.conftest import data_dir


def test_check_exit_status_follows_the_gate(spark, tmp_dir):
    target = os.path.join(tmp_dir, "out")
    status = main(["check", data_dir("sf0.001"), target])
    gate = read_table(spark, os.path.join(target, "quality", "gate")).first()
    assert status == (0 if gate.gate == "PASSED" else 1)
    assert gate.pass_count + gate.fail_count + gate.info_count == 112
    report = read_table(spark, os.path.join(target, "quality", "report"))
    assert report.count() == 112
