"""salescope"""
