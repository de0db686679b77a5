"""Extract, land, load and reconcile data with Spark."""

from quayline.model import Entity, Run
from quayline.session import build_session
from quayline.sources.lake import Lake

__all__ = ["Entity", "Lake", "Run", "build_session"]
