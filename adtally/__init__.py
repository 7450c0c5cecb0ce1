"""Advertising delivery and revenue analytics on Apache Spark."""

from adtally.rules import DEFAULT_RULES, Rules
from adtally.sources.inputs import Inputs

__all__ = ["DEFAULT_RULES", "Inputs", "Rules"]
