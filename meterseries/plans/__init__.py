"""Ready-made jobs: each reads the metering tables under a warehouse folder and returns a result."""
