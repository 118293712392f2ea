"""Fault injection for interrupting a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest


@contextmanager
def stopped_at(owner: object, name: str) -> Iterator[None]:
    """Patch function `name` on `owner` to raise, and assert the block fails with that error."""
    failure = RuntimeError("stopped by the test")
    with patch.object(owner, name, side_effect=failure):
        with pytest.raises(Exception, match=str(failure)):
            yield
