"""The jobs: cleaning, loading, revenue, reports, profiling and synthetic data."""
