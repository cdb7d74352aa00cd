"""Structured reports for job runs."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, fields
from typing import Self

LOG = logging.getLogger("fieldtally")


@dataclass(frozen=True)
class JobReport:
    """Base class for job reports. Fields declared with `repr=False` are excluded from the JSON."""

    def to_json(self) -> str:
        """Serialize the report as a JSON object with ISO 8601 timestamps."""
        values = {
            field.name: getattr(self, field.name)
            for field in fields(self)
            if field.repr
        }
        return json.dumps(values, default=lambda timestamp: timestamp.isoformat())

    def logged(self) -> Self:
        """Log the report as a single line of JSON and return the report."""
        LOG.info("%s %s", type(self).__name__, self.to_json())
        return self
