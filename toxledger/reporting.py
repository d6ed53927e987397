"""Logging of job metrics."""

import json
import logging
from collections.abc import Mapping
from typing import Any

log = logging.getLogger("toxledger")


def report(subject: str, metrics: Mapping[str, Any]) -> str:
    """Log ``metrics`` as a single line of JSON and return the JSON string."""
    metrics_json = json.dumps(dict(metrics), ensure_ascii=False, default=str)
    log.info("%s: %s", subject, metrics_json)
    return metrics_json
