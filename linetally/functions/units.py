"""Data volume constants. Usage is recorded in MB."""

MB_PER_GB = 1024
# Monthly volume threshold at which a client counts as a heavy user.
TWENTY_GB = 20 * MB_PER_GB
