"""Orchestrate the daily and weekly jobs: scheduled runs, backfills and restarts.

Each entry point queries the ledger for pending work and then runs each job once for all of its dates.
The date is an ordinary grouping key, so a year takes the same Spark stages as a day. The two daily
jobs share no tables and run concurrently.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import chain

from pyspark import inheritable_thread_target
from pyspark.sql import Row

from casechatter.functions.dates import (
    WEDNESDAY,
    normalize_dates,
    date_range,
    days_before,
    utc_today,
)
from casechatter.jobs.feed import FeedTable
from casechatter.jobs.ledger import Job, Ledger, Status
from casechatter.jobs.reports import store_reports
from casechatter.jobs.tweets import write_tweet_summary
from casechatter.jobs.weekly import store_weeks
from casechatter.plans.countries import CountryList
from casechatter.sources.inbox import ReportInbox
from casechatter.storage.lake import Lake
from casechatter.storage.tables import COUNTRY_TOTALS, TWEET_SUMMARY

log = logging.getLogger(__name__)

DAILY_JOBS = (Job.REPORTS, Job.TWEETS)
# A run is considered stale if it has not ended this long after it was submitted or started.
STALE_RUN_TIMEOUT = timedelta(hours=6)
# Placeholder that reports and other schedulers' logs use for a run with no status.
NEVER = "NEVER"

RunsByDateAndJob = dict[tuple[date, int], Row]


@dataclass(frozen=True)
class JobAttempt:
    """The result of running one job for one date, with its prior status and error, if any.

    ``written_days`` is empty if the run failed or found no usable input; in both cases the run remains due.
    """

    job: Job
    day: date
    prior_status: str | None
    error: Exception | None = None
    written_days: tuple[date, ...] = ()


def raise_on_failures(attempts: list[JobAttempt]) -> None:
    """Raise the errors of any failed jobs as an ``ExceptionGroup``, for callers that need every job to succeed."""
    if errors := list(
        {attempt.job: attempt.error for attempt in attempts if attempt.error}.values()
    ):
        raise ExceptionGroup("Some jobs failed; the ledger shows which", errors)


class Schedule:
    """Runs the jobs that load a report folder and a tweet folder into one lake.

    Methods that schedule work from the ledger return the runs they attempted. Job failures are logged and
    recorded but not raised, so one job cannot block the other. See ``ReportInbox`` for ``publishers``.
    """

    def __init__(
        self,
        lake: Lake,
        report_folder: str,
        tweet_folder: str,
        country_list: CountryList,
        publishers: str | None = None,
    ):
        self._lake = lake
        self._report_folder = report_folder
        self._tweet_folder = tweet_folder
        self._country_list = country_list
        self._publishers = publishers
        self._ledger = Ledger(lake)

    def run_day(
        self, day: date | None = None, today: date | None = None
    ) -> list[JobAttempt]:
        """Process ``day`` (default: yesterday), skipping jobs that are completed or still in progress.

        The weekly join runs afterwards if ``day`` is a Wednesday, or if ``day`` is omitted and today is a Wednesday.
        """
        if day is not None:
            return self._catch_up([day], [day], _is_due)
        today = today or utc_today()
        yesterday = today - timedelta(days=1)
        return self._catch_up([yesterday], [yesterday, today], _is_due)

    def backfill(
        self, start: date, end: date, redo_completed: bool = False
    ) -> list[JobAttempt]:
        """Process every date from ``start`` to ``end`` inclusive, with a weekly join for each Wednesday."""
        days = date_range(start, end)
        return self._catch_up(
            days, days, (lambda run: True) if redo_completed else _is_due
        )

    def resume(self, start: date, end: date) -> list[JobAttempt]:
        """After a complete shutdown, retry the runs in the range that failed, stalled or never started."""
        days = date_range(start, end)
        return self._catch_up(days, days, _is_unfinished)

    def restart(self) -> list[JobAttempt]:
        """Like ``resume``, for the dates on which the ledger shows a run that started but did not complete."""
        runs = self._ledger.runs().items()
        days = normalize_dates(
            day
            for (day, job), run in runs
            if _is_scheduled(day, job) and _is_started_but_incomplete(run)
        )
        return self._catch_up(days, days, _is_unfinished, only_own_changes=True)

    def rebuild(self) -> None:
        """Rewrite the output of all completed runs, e.g. to recover lost tables. The ledger is not modified."""
        runs = self._ledger.runs()
        for job in Job:
            completed_dates = (
                day
                for day, _ in runs
                if _is_scheduled(day, job) and not _is_unfinished(runs.get((day, job)))
            )
            if days_by_run_date := {
                day: days_before(day) if job is Job.WEEKLY else [day]
                for day in normalize_dates(completed_dates)
            }:
                self._store(job, days_by_run_date)

    def _catch_up(
        self,
        days: list[date],
        run_dates: list[date],
        is_due: Callable[[Row | None], bool],
        only_own_changes: bool = False,
    ) -> list[JobAttempt]:
        """Run the daily jobs that are due for ``days``, then the weekly jobs that are due for ``run_dates``.

        A completed week is rejoined only for the days that this call reprocesses and, unless
        ``only_own_changes`` is set, the days reprocessed since its last run. The week is marked as submitted
        first, so it remains due if this call is interrupted between the daily and weekly jobs.
        """
        requested_weeks = [day for day in run_dates if _is_scheduled(day, Job.WEEKLY)]
        wednesdays = normalize_dates(
            chain(requested_weeks, map(_get_weekly_run_date, days))
        )
        runs = self._ledger.runs(chain(days, wednesdays, *map(days_before, wednesdays)))
        due_by_job = {
            job: {day: [day] for day in days if is_due(runs.get((day, job)))}
            for job in DAILY_JOBS
        }
        due_days = set(chain.from_iterable(due_by_job.values()))
        reopened_weeks = [
            day
            for day in set(map(_get_weekly_run_date, due_days))
            if not _is_unfinished(runs.get((day, Job.WEEKLY)))
        ]
        self._ledger.record(Job.WEEKLY, reopened_weeks, Status.SUBMITTED)
        with ThreadPoolExecutor(len(DAILY_JOBS)) as executor:
            attempt_in_thread = inheritable_thread_target(self._lake.spark)(
                self._attempt
            )
            futures = [
                executor.submit(attempt_in_thread, job, days_by_run_date, runs)
                for job, days_by_run_date in due_by_job.items()
            ]
        attempts = [attempt for future in futures for attempt in future.result()]

        failed_days = {attempt.day for attempt in attempts if attempt.error}
        days_by_week = {}
        for wednesday in wednesdays:
            run, window = runs.get((wednesday, Job.WEEKLY)), days_before(wednesday)
            if is_due(run) and (
                wednesday in requested_weeks
                or (_is_started_but_incomplete(run) and not due_days.isdisjoint(window))
            ):
                days_by_week[wednesday] = window
            elif not _is_unfinished(run):
                stale_days = (
                    []
                    if only_own_changes
                    else [day for day in window if _has_daily_run_since(day, run, runs)]
                )
                days_by_week[wednesday] = normalize_dates(
                    [*due_days.intersection(window), *stale_days]
                )
        # Days that raised an error block their week; missing input files do not, as they may never arrive.
        ready_weeks = {
            wednesday: week_days
            for wednesday, week_days in days_by_week.items()
            if week_days and failed_days.isdisjoint(week_days)
        }
        self._ledger.record(
            Job.WEEKLY, reopened_weeks - ready_weeks.keys(), Status.FAILED
        )
        return attempts + self._attempt(Job.WEEKLY, ready_weeks, runs)

    def _attempt(
        self, job: Job, days_by_run_date: dict[date, list[date]], runs: RunsByDateAndJob
    ) -> list[JobAttempt]:
        """Run ``job`` and record the outcome. ``days_by_run_date`` maps each run date to the days it writes."""
        if not days_by_run_date:
            return []
        prior_runs, error, completed_dates = (
            {day: runs.get((day, job)) for day in days_by_run_date},
            None,
            [],
        )
        self._ledger.submit(job, prior_runs)
        try:
            with self._ledger.run(job, days_by_run_date) as run:
                run.completed_days = self._store(job, days_by_run_date)
            completed_dates = run.completed_days
        except Exception as exc:
            log.exception(
                "%s failed for %s to %s",
                job.name,
                min(days_by_run_date),
                max(days_by_run_date),
            )
            error = exc
        if not error and (
            pending_dates := sorted(days_by_run_date.keys() - completed_dates)
        ):
            log.warning(
                "%s found no usable input for %s, which stay due",
                job.name,
                ", ".join(map(str, pending_dates)),
            )
        return [
            JobAttempt(
                job,
                day,
                _get_run_status(prior_run),
                error,
                tuple(days_by_run_date[day]) if day in completed_dates else (),
            )
            for day, prior_run in prior_runs.items()
        ]

    def _store(self, job: Job, days_by_run_date: dict[date, list[date]]) -> list[date]:
        """Write the job's tables and return the dates that had usable input."""
        lake = self._lake
        days = normalize_dates(chain.from_iterable(days_by_run_date.values()))
        if job is Job.REPORTS:
            inbox = ReportInbox(lake.spark, self._report_folder, self._publishers)
            return store_reports(lake, days, inbox, self._country_list)
        if job is Job.TWEETS:
            feed = FeedTable(lake, self._tweet_folder)
            feed.register(days)
            return write_tweet_summary(lake, days, feed.tweets())
        store_weeks(
            lake,
            days_by_run_date,
            lake.read(COUNTRY_TOTALS),
            lake.read(TWEET_SUMMARY),
            only=days,
        )
        return list(days_by_run_date)


def _is_scheduled(day: date, job: int) -> bool:
    return job in DAILY_JOBS or day.weekday() == WEDNESDAY


def _get_weekly_run_date(day: date) -> date:
    """Return the date of the weekly run that covers ``day``."""
    return day + timedelta(days=7 - (day.weekday() - WEDNESDAY) % 7)


def _get_run_status(run: Row | None) -> str | None:
    return run.run_status if run else None


def _is_unfinished(run: Row | None) -> bool:
    return _get_run_status(run) != Status.COMPLETED


def _is_started_but_incomplete(run: Row | None) -> bool:
    """Return whether a run has started but not completed."""
    return _get_run_status(run) not in (None, NEVER, Status.COMPLETED)


def _is_due(run: Row | None) -> bool:
    """Return whether a run is neither completed nor in progress. Stale runs count as due."""
    if _get_run_status(run) in (Status.SUBMITTED, Status.RUNNING):
        last_activity_time = max(run.submit_time or 0, run.app_starttime or 0)
        return time.time() - last_activity_time > STALE_RUN_TIMEOUT.total_seconds()
    return _is_unfinished(run)


def _has_daily_run_since(day: date, weekly_run: Row, runs: RunsByDateAndJob) -> bool:
    return any(
        runs[day, job].last_seq > weekly_run.last_seq
        for job in DAILY_JOBS
        if (day, job) in runs
    )
