"""Load wide-format lab sample sheets into the normalized store."""
