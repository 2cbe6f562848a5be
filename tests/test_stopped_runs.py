"""The cadence job stopped after each of its writes, then run again."""

import pytest

from briefkit.plans import cadence
from briefkit.sources import versions
from tests.support import spark_rows, tables_dir


class Stopped(Exception):
    pass


@pytest.mark.parametrize("writes", [1, 2])
def test_no_command_is_lost(spark, tmp_path, monkeypatch, writes):
    tables = tables_dir("sf0.001")
    expected = spark_rows(cadence.apply_reply_commands_to(spark, tables, str(tmp_path / "whole")))
    assert any(row[-2] for row in expected)  # some subscriptions got a command
    write, done = versions.write_version, []

    def stop_after(df, folder, number):
        path = write(df, folder, number)
        done.append(folder)
        if len(done) == writes:
            raise Stopped
        return path

    monkeypatch.setattr(versions, "write_version", stop_after)
    with pytest.raises(Stopped):
        cadence.apply_reply_commands_to(spark, tables, str(tmp_path / "stopped"))
    monkeypatch.undo()
    assert spark_rows(cadence.apply_reply_commands_to(spark, tables, str(tmp_path / "stopped"))) == expected
