import io
import pickle

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer


class LibraryBlockingUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        assert not module.startswith(
            "firstrung"
        ), f"an executor would have to import {module} for {name}"
        return super().find_class(module, name)


@pytest.fixture(autouse=True)
def tasks_need_no_installed_library(monkeypatch):
    """Fail if unpickling a task imports firstrung, which local workers would silently find in the working directory."""
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, task):
        serialized = original_dumps(serializer, task)
        if not isinstance(task, Broadcast):
            LibraryBlockingUnpickler(io.BytesIO(serialized)).load()
        return serialized

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
