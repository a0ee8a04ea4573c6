"""Labelled pages from which the page model learns; all of them are made up.

``data-main="1"`` marks main text, ``data-main="0"`` what isn't within it.
"""

_LONG = "The river rose in the night and by morning the lower road was under water, so the market moved uphill."
_NAV = '<ul class="menu"><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/about">About us</a></li></ul>'
_HEAD = "<html><head><meta charset=utf-8><title>A flood in the valley</title></head>"

LABELLED_PAGES = (
    f"""{_HEAD}<body><nav>{_NAV}</nav><div class="ad">Buy two lamps and get a third one free of charge this week only.</div>
    <article data-main="1"><h1>A flood in the valley</h1><p>{_LONG}</p><p>Nobody was hurt.</p><p>{_LONG}</p></article>
    <footer>Copyright by the valley paper, all rights reserved, printed on paper since long ago.</footer></body></html>""",
    f"""{_HEAD}<body><header class="site header"><h1>The Valley Paper</h1><p>News every day for everyone in the valley and beyond.</p>{_NAV}</header>
    <main><article class="post" data-main="1"><h2>Bridge closed</h2><p>{_LONG}</p><ul><li>The old bridge</li><li>The new bridge</li></ul><blockquote>{_LONG}</blockquote>
    <div class="share social" data-main="0"><a href="#">Share</a></div></article>
    <section class="comments" id="comments"><h3>Comments</h3><div class="comment"><p>I saw it from my window and it was much worse than the paper says.</p></div>
    <div class="comment reply"><p>So did I, and my cellar is still full of water, thank you for asking.</p></div></section></main>
    <aside class="sidebar"><h3>Most read</h3><p>Ten ways to dry a carpet that you have never heard about before.</p>{_NAV}</aside>
    <footer class="footer"><p>Contact the editors by letter or visit them at the market on Mondays.</p></footer></body></html>""",
    f"""{_HEAD}<body><div id="cookie" class="notice banner cookie consent"><p>We store cookies on your device to make this site work better for you.</p><button>Accept</button></div>
    <div class="nav navigation breadcrumb"><a href="/">Home</a> <a href="/news">News</a></div>
    <div id="content" class="content main entry" data-main="1"><h1>How to dry a cellar</h1><p>{_LONG}</p><h2>Tools</h2><p>A pump.</p><pre>pump --start</pre>
    <table><tr><th>Day</th><th>Level</th></tr><tr><td>Monday</td><td>Two metres</td></tr></table><p>{_LONG}</p></div>
    <form class="newsletter subscribe"><p>Get our letter every week, with all the news that matters to you.</p><fieldset>Your address</fieldset></form>
    <div class="related links"><h3>Related</h3>{_NAV}</div><div class="footer copyright legal">All rights reserved by the owners of this site.</div></body></html>""",
    f"""{_HEAD}<body><div class="header top"><div class="logo">Cellar Forum</div><form class="search"><p>Search this forum for words</p></form></div>
    <div class="article body text story" data-main="1"><p>{_LONG}</p><div class="advert ads sponsored promo" data-main="0"><p>This pump is the best one that money can buy, says its maker.</p></div>
    <p>{_LONG}</p><figure><figcaption>The old bridge in spring.</figcaption></figure><dl><dt>Pump</dt><dd>A machine that moves water.</dd></dl></div>
    <div class="widget side"><p>The weather today is dry with some clouds in the late afternoon.</p></div>
    <div class="popup modal overlay"><p>Before you leave, read our offer for new readers of the paper.</p></div></body></html>""",
    f"""{_HEAD}<body><section role="main" data-main="1"><header><h1>Letters</h1></header><p>{_LONG}</p><section><h2>Second letter</h2><p>Dear all.</p><p>{_LONG}</p></section></section>
    <div role="navigation">{_NAV}</div><div role="complementary"><p>Readers also liked these letters from other valleys near by.</p></div>
    <div id="disqus" class="comments responses discussion"><ol><li><p>What a fine letter, I read it twice and then once more.</p></li></ol></div></body></html>""",
    f"""{_HEAD}<body><div class="page wrapper container"><div class="menu nav">{_NAV}</div><article data-main="1"><h1>Short note</h1><p>It rained.</p>
    <nav class="toc" data-main="0">{_NAV}</nav><p>{_LONG}</p><aside class="ad" data-main="0"><p>New boots for wet days, now in all sizes at the market.</p></aside><p>It stopped.</p></article>
    <footer><nav>{_NAV}</nav><p>Printed in the valley.</p></footer></div></body></html>""",
    f"""{_HEAD}<body><div><div class="nav">{_NAV}</div></div><article data-main="1"><div><h1>Two notes</h1><div><p>Rain.</p><div><p>Wind.</p><p>{_LONG}</p></div></div></div>
    <div><div><div><p>{_LONG}</p></div><p>Sun.</p></div></div><div><p>Snow.</p></div></article><div><div class="ad"><p>Warm hats for cold days, now at half the price.</p></div></div></body></html>""",
    f"""{_HEAD}<body data-main="1"><div class="nav" data-main="0">{_NAV}</div><b>A flood in the valley</b><br><br>{_LONG}<br><br>{_LONG}<br><br>It stopped.
    <hr><div class="footer" data-main="0">Printed in the valley since long ago, all rights reserved.</div></body></html>""",
    f"""{_HEAD}<body bgcolor=white data-main="1"><h1>Rain</h1>{_LONG}<p>{_LONG}<p>It stopped.<table data-main="0"><tr><td><a href="/">Home</a></td><td><a href="/news">News</a></td></tr></table></body></html>""",
    f"""<html><body data-main="1">{_LONG}<br><br>It stopped.<br><br>{_LONG}</body></html>""",
    f"""<html><body data-main="1"><center data-main="0"><a href="/">Home</a> | <a href="/news">News</a></center><font size=4>Letters</font><br>{_LONG}<br>{_LONG}<hr></body></html>""",
    f"""{_HEAD}<body data-main="1"><h2>Wind</h2>{_LONG}<ul><li>The old bridge</li><li>The new bridge</li></ul>{_LONG}<form data-main="0">Search this site</form></body></html>""",
    f"""<body text=black data-main="1"><div data-main="0">{_NAV}</div>{_LONG}<br><br><img src="bridge.gif"><br>{_LONG}<br><br>Nobody was hurt.""",
    f"""<i data-main="1">Rain.</i> {_LONG}<br><br>{_LONG}""",
    """<b data-main="1">It rained</b> in the valley.""",
    f"""<a href="#text">Skip to the text</a><div class="nav">{_NAV}</div><article data-main="1"><p>{_LONG}</p><p>Snow.</p></article>""",
    f"""{_HEAD}<body>Please wait.<div class="menu">{_NAV}</div><article data-main="1"><h1>Snow</h1><p>{_LONG}</p></article><footer>Printed in the valley.</footer></body></html>""",
)
