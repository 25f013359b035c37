"""Named jobs: each reads the folder of collector tables and returns a DataFrame."""
