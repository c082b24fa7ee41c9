"""Streaming jobs.

Each ``*_writer`` function connects a stream to its sink and returns the writer, which can be
started with any trigger. Each job takes the arguments of a batch job, processes all available
files and returns the stored result; rerunning it with the same ``output_dir`` resumes the stream.

Payments and requests can arrive weeks late and must not be dropped, so no job sets a watermark.
State is kept per customer or day instead, and never per event.
"""
