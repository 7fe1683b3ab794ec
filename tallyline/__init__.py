"""Tallyline: Spark jobs that turn messy reports of running totals into tidy time series."""

from tallyline.session import build_session, configure

__all__ = ["build_session", "configure"]
__version__ = "0.1.0"
