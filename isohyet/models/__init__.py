"""Models trained on the archive. Only their few parameters are collected to the driver."""
