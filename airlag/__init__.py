"""Flight-delay modelling on Spark: from raw flight files to trained, monitored models."""

__version__ = "0.1.0"
