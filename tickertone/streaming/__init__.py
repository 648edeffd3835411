"""Structured Streaming jobs that incrementally update tables as files arrive.

Each ``stream_*`` job processes all available input and returns its table. Rerunning with the same
``out_dir`` resumes from the checkpoint. To use another source or trigger, pass your own stream to the
same operators and start the writer with ``runner.start``. There are no event-time watermarks, because
late data must never be dropped.
"""
