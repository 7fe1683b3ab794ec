import json
from contextlib import contextmanager

import pytest

from tallyline import build_session
from tallyline.operators.skew import MAX_GROUP_ROWS_SETTING
from tallyline.sinks.catalog import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("session")
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={folder}",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
    }
    return build_session("local[*]", settings)


@pytest.fixture
def store(spark):
    return Store.scratch(spark)


@pytest.fixture
def at_scale(spark):
    """Force large-scale code paths on small inputs: disable broadcast joins and split groups."""
    settings = {
        MAX_GROUP_ROWS_SETTING: "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["small", "at_scale"])
def at_any_scale(request):
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")


@pytest.fixture
def setting(spark):
    """Provide a function that sets a session config for the duration of one test."""
    names = []

    def set_conf(name, value):
        names.append(name)
        spark.conf.set(name, value)

    yield set_conf
    for name in names:
        spark.conf.unset(name)


@pytest.fixture
def task_metrics(spark, tmp_path_factory):
    """Provide a function that runs an action and returns its task metrics from the event log."""
    jvm, sc = spark._jvm, spark._jsc.sc()

    def collect_metrics(action):
        folder = tmp_path_factory.mktemp("events")
        conf = sc.getConf()
        for name in ("compress", "rolling.enabled"):
            conf.set(f"spark.eventLog.{name}", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (folder / "tasks").read_text().splitlines())
        return [event["Task Metrics"] for event in events if "Task Metrics" in event]

    return collect_metrics


@pytest.fixture
def stop_at(monkeypatch):
    """Simulate a job failure: ``with stop_at(owner, name)`` patches that function to raise."""

    @contextmanager
    def inject_failure(owner, name):
        def raise_interrupted(*_, **__):
            raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch:
            patch.setattr(owner, name, raise_interrupted)
            with pytest.raises(Exception, match="stopped by the test"):
                yield

    return inject_failure
