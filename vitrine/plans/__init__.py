"""End-to-end jobs: the model graph, loads, the build and the dashboard refresh."""
