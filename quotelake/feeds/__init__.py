"""Parse vendor responses into typed, validated records. This package performs no storage I/O."""
