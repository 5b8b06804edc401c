"""Inspect executed Spark jobs and plans by parsing the event log."""

import json
import re
import uuid
from collections import Counter, defaultdict
from contextlib import contextmanager
from pathlib import Path

_TAG_PATTERN = re.compile(rb"tagged-[0-9a-f]{32}")
_OPERATOR_PATTERN = re.compile(rb'"nodeName":"(\w+)')
_EXCHANGE_PATTERN = re.compile(rb'"simpleString":"Exchange ([^"]*)')
_IGNORED_EVENTS = (
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


class Executions:
    """Track jobs and plan operators by job tag, including checkpoints and writes."""

    @staticmethod
    def settings(log_dir: Path) -> dict[str, str]:
        return {
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(log_dir),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(_IGNORED_EVENTS),
            "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
            "spark.sql.ui.explainMode": "simple",
        }

    def __init__(self, spark):
        self._context = spark.sparkContext
        self._position = 0
        self._jobs = Counter()
        self._operators = defaultdict(set)
        self._exchanges = defaultdict(list)
        self._tasks = defaultdict(set)

    @contextmanager
    def tagged(self):
        """Add a unique tag to the jobs this thread and its streaming queries run in the block."""
        tag = f"tagged-{uuid.uuid4().hex}"
        self._context.addJobTag(tag)
        try:
            yield tag
        finally:
            self._context.removeJobTag(tag)

    def jobs(self, tag: str) -> int:
        self._read_on()
        return self._jobs[tag]

    def operators(self, tag: str) -> set[str]:
        self._read_on()
        return self._operators[tag]

    def shuffle_keys(self, tag: str) -> set[str]:
        """Return the names of all columns used as shuffle partitioning keys."""
        self._read_on()
        return set(re.findall(r"(\w+)#\d+", " ".join(self._exchanges[tag])))

    def tasks(self, tag: str, operator: str) -> set[int]:
        """Return the task counts of the stages that contain ``operator``."""
        self._read_on()
        return self._tasks[tag, operator]

    def _read_on(self):
        self._context._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        (log_path,) = Path(self._context.getConf().get("spark.eventLog.dir")).glob(
            "local-*"
        )
        with log_path.open("rb") as events:
            events.seek(self._position)
            for line in events:
                if line.endswith(b"\n"):
                    self._position += len(line)
                    self._note(line)

    def _note(self, event: bytes):
        if tag := _TAG_PATTERN.search(event):
            self._jobs[tag[0].decode()] += event.startswith(
                b'{"Event":"SparkListenerJobStart"'
            )
            self._operators[tag[0].decode()].update(
                map(bytes.decode, _OPERATOR_PATTERN.findall(event))
            )
            self._exchanges[tag[0].decode()] += map(
                bytes.decode, _EXCHANGE_PATTERN.findall(event)
            )
            if event.startswith(b'{"Event":"SparkListenerJobStart"'):
                self._note_stages(tag[0].decode(), json.loads(event)["Stage Infos"])

    def _note_stages(self, tag: str, stages: list[dict]):
        for stage in stages:
            for scope in filter(None, (rdd.get("Scope") for rdd in stage["RDD Info"])):
                self._tasks[tag, json.loads(scope)["name"]].add(
                    stage["Number of Tasks"]
                )
