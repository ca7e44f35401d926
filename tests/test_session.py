"""The shared folder comes from the session and is never invented."""

from __future__ import annotations

import pytest

from cowatch import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _NoDir:
    def isDefined(self):
        return False


class _Spark:
    """A stand-in session whose configuration names no checkpoint folder."""

    def __init__(self, values):
        self.conf = _Conf(values)

        class _SC:
            class _jsc:
                @staticmethod
                def sc():
                    class _Inner:
                        @staticmethod
                        def getCheckpointDir():
                            return _NoDir()
                    return _Inner()
        self.sparkContext = _SC()


def test_shared_dir_is_read_from_the_session():
    assert session.shared_dir(_Spark({"spark.checkpoint.dir": "hdfs://cluster/shared/"})) == "hdfs://cluster/shared"


def test_missing_shared_dir_fails_instead_of_using_a_local_folder():
    with pytest.raises(RuntimeError):
        session.shared_dir(_Spark({}))


def test_run_folders_are_fresh_per_run():
    spark = _Spark({"spark.checkpoint.dir": "/shared"})
    a, b = session.run_folder(spark, "job"), session.run_folder(spark, "job")
    assert a != b and a.startswith("/shared/cowatch/job/")
