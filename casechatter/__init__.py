"""Apache Spark pipelines that turn raw epidemic reports and tweets into dashboard tables."""

__version__ = "0.1.0"
