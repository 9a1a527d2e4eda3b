"""Column expressions: device-id hashes, timestamp parsing and the significance test."""
