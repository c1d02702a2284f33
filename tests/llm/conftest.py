import pytest


@pytest.fixture
def long_routes(monkeypatch):
    """Force multi-hop shuffle routing and multiple addresses per task, as on a very large corpus."""
    monkeypatch.setattr("wordtrail.llm.kernels.parcels.FAN_OUT", 5)
    monkeypatch.setattr("wordtrail.llm.shares.MAX_OWN_TASKS", 1)
