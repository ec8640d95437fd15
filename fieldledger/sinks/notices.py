"""Email notifications that link recipients to a delivered bundle."""

import html
import os
import smtplib
import ssl
from collections.abc import Mapping
from dataclasses import dataclass, field
from email.message import EmailMessage
from email.utils import formataddr

from fieldledger.errors import SettingsError
from fieldledger.sinks.bundles import Bundle


@dataclass(frozen=True)
class NoticeSettings:
    """Sender and recipient settings for notification emails."""

    sender: str
    recipients: str
    copies: str | None = None
    sender_name: str = "Reporting team"
    recipient_name: str = "colleague"

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "NoticeSettings":
        """Load settings from environment variables. Multiple addresses are comma-separated."""
        required = {"sender": "SENDER_EMAIL", "recipients": "RECIPIENT_EMAIL"}
        optional = {
            "copies": "CC_EMAIL",
            "sender_name": "SENDER_NAME",
            "recipient_name": "RECIPIENT_NAME",
        }
        return cls(**_read_env_settings(environment, required, optional))


@dataclass(frozen=True)
class MailServer:
    """An SMTP server that supports STARTTLS."""

    address: str
    user: str | None = None
    password: str = field(default="", repr=False)

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "MailServer":
        """Load ``SMTP_SERVER`` (``host:port``) and optional credentials from environment variables."""
        optional = {"user": "SMTP_USER", "password": "SMTP_PASSWORD"}
        return cls(
            **_read_env_settings(environment, {"address": "SMTP_SERVER"}, optional)
        )

    def send(self, message: EmailMessage) -> None:
        """Send ``message`` over a TLS-encrypted connection."""
        host, _, port = self.address.partition(":")
        with smtplib.SMTP(host, int(port or 587), timeout=60) as connection:
            connection.starttls(context=ssl.create_default_context())
            if self.user:
                connection.login(self.user, self.password)
            connection.send_message(message)


def compose_notification(
    bundle: Bundle, link: str, settings: NoticeSettings
) -> EmailMessage:
    """Build a plain-text and HTML email with the ``link`` to ``bundle`` and each dataset's row count."""
    row_counts = "; ".join(
        f"{name}: {dataset.row_count:,} rows"
        for name, dataset in bundle.datasets.items()
    )
    intro = [
        f"Hello {settings.recipient_name},",
        f"The exports of {bundle.day} are ready ({row_counts}).",
    ]

    message = EmailMessage()
    message["Subject"] = f"Exports of {bundle.day}"
    message["From"] = formataddr((settings.sender_name, settings.sender))
    message["To"] = settings.recipients
    if settings.copies:
        message["Cc"] = settings.copies
    message.set_content("\n\n".join([*intro, link, settings.sender_name]))
    anchor = f'<a href="{html.escape(link)}">{html.escape(bundle.name)}</a>'
    paragraphs = [*map(html.escape, intro), anchor, html.escape(settings.sender_name)]
    message.add_alternative(
        "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs), subtype="html"
    )
    return message


def _read_env_settings(
    environment: Mapping[str, str], required: dict[str, str], optional: dict[str, str]
) -> dict[str, str]:
    missing = [
        variable for variable in required.values() if not environment.get(variable)
    ]
    if missing:
        raise SettingsError(f"set {', '.join(missing)}")
    variables = required | optional
    return {
        setting: environment[variable]
        for setting, variable in variables.items()
        if environment.get(variable)
    }
