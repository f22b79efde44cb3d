"""Options that the Kafka source and sink pass on, seen by a stand-in reader and writer."""

from types import SimpleNamespace

from orderflow.sources import publish
from orderflow.sources.topic import read_kafka_stream


class Recorder:
    def __init__(self):
        self.options = {}

    def format(self, name):
        self.kind = name
        return self

    def option(self, name, value):
        self.options[name] = value
        return self

    def load(self):
        return self

    def save(self):
        self.saved = True


def test_source_options():
    source = read_kafka_stream(SimpleNamespace(readStream=Recorder()), "broker:9092", "sales", "earliest", 1000, 32)
    assert source.kind == "kafka"
    assert source.options == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "sales", "startingOffsets": "earliest",
                              "failOnDataLoss": "false", "maxOffsetsPerTrigger": "1000", "minPartitions": "32"}
    plain = read_kafka_stream(SimpleNamespace(readStream=Recorder()), "broker:9092", "sales")
    assert plain.options["startingOffsets"] == "latest" and len(plain.options) == 4


def test_sink_options(monkeypatch):
    sink = Recorder()
    monkeypatch.setattr(publish, "encode_events", lambda events: SimpleNamespace(write=sink))
    publish.publish_events(None, "broker:9092", "sales")
    assert sink.kind == "kafka" and sink.saved
    assert sink.options == {"kafka.bootstrap.servers": "broker:9092", "topic": "sales", "kafka.acks": "all", "kafka.enable.idempotence": "true"}
